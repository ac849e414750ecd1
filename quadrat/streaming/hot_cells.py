"""Maintain a ranking of the hottest cells from a stream of trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrat.operators.cube import Cube
from quadrat.operators.hot_cells import TOP_CELLS, hottest_cells
from quadrat.sources.records import valid_pickups
from quadrat.sources.snapshots import WHOLE_TABLE, Delivery, SnapshotTable
from quadrat.streaming.runner import start_stream, state_partitions
from quadrat.workspace import materialise

SCHEMA = "rank int, cx long, cy long, cz long, n long, score double"
CELLS_PER_PARTITION = 30_000


class LiveHotCells:
    """Overwrites the ``hottest`` table after every micro-batch.

    The counts are kept in Spark's state store. The cube bounds the state size, so no watermark is
    needed and late trips are never dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cube: Cube = Cube(), k: int = TOP_CELLS
    ) -> None:
        self.folder = folder
        self.cube = cube
        self.k = k
        self.hottest = SnapshotTable(spark, f"{folder}/hottest", SCHEMA)

    def start(
        self, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw trips."""
        counts = self.cube.count(valid_pickups(trips))
        with state_partitions(
            trips.sparkSession, math.ceil(self.cube.size / CELLS_PER_PARTITION)
        ):
            return start_stream(
                counts,
                self.update,
                self.folder,
                trigger_interval,
                output_mode="complete",
            )

    def update(self, counts: DataFrame, delivery: Delivery) -> None:
        """Rank the cells from the cumulative counts and commit the top ``k``."""
        ranked_df = hottest_cells(materialise(counts), self.cube, self.k)
        self.hottest.commit(ranked_df, delivery, replacing=WHOLE_TABLE)
