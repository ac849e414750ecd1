"""A persisted cube of event counts, updated incrementally without recomputing its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators.cube import CELL_COLUMNS, Cube
from quadrat.sources.snapshots import WHOLE_TABLE, Delivery, SnapshotTable

SCHEMA = "cx long, cy long, cz long, n long, added long"


class CubeStore:
    """Stores each non-empty cell's total count ``n`` and the count ``added`` since the build."""

    def __init__(self, spark: SparkSession, path: str, cube: Cube = Cube()) -> None:
        self.table = SnapshotTable(spark, path, SCHEMA)
        self.cube = cube

    @property
    def exists(self) -> bool:
        """Whether the cube has been built."""
        return self.table.current().version > 0

    def build(self, history: DataFrame) -> None:
        """Overwrite the cube with the counts of ``history``."""
        counts = self.cube.count(history).selectExpr("*", "0L AS added")
        self.table.publish(self.table.stage(counts, self.table.emptied()))

    def merge(self, events: DataFrame, delivery: Delivery) -> None:
        """Add ``events`` to the cell counts. Idempotent per ``delivery``."""
        new_counts = self.cube.count(events).selectExpr("*", "n AS added")
        merged_counts = (
            self.counts()
            .unionByName(new_counts)
            .groupBy(*CELL_COLUMNS)
            .agg(F.sum("n").alias("n"), F.sum("added").alias("added"))
        )
        self.table.commit(merged_counts, delivery, replacing=WHOLE_TABLE)

    def counts(self) -> DataFrame:
        """Return the current cell counts."""
        return self.table.read()
