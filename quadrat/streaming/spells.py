"""Sessionise the pickups around each stand using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import to_epoch_seconds, to_month_index
from quadrat.functions.geometry import Point
from quadrat.operators.box_grid import BoxGrid
from quadrat.operators.shapes import Circles
from quadrat.sources.records import valid_pickups
from quadrat.sources.snapshots import Delivery, SnapshotTable
from quadrat.streaming.runner import start_stream
from quadrat.workspace import materialise

SCHEMA = (
    "stand_id long, first_ts timestamp_ntz, last_ts timestamp_ntz, n long, "
    "first_month int, last_month int"
)
MONTH_COLUMNS = ("first_month", "last_month")


class StandSessions:
    """Sessions of pickups within ``radius`` of a stand, split at gaps over ``gap`` seconds.

    Sessions are partitioned by start and end month. Each batch is merged with only the partitions
    it can affect, and a late-arriving trip can still merge two existing sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stands: DataFrame,
        radius: float,
        gap: int,
    ) -> None:
        self.folder = folder
        self.gap = gap
        self.circles = Circles.around(materialise(stands), radius)
        self.grid = BoxGrid.fit(self.circles.rows)
        self.table = SnapshotTable(spark, f"{folder}/spells", SCHEMA, MONTH_COLUMNS)

    def start(
        self, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start sessionising a stream of raw trips."""
        pickups = valid_pickups(trips).select("x", "y", "ts")
        return start_stream(pickups, self.update, self.folder, trigger_interval)

    def update(self, pickups: DataFrame, delivery: Delivery) -> None:
        """Merge one micro-batch into the stored sessions."""
        partial_sessions = materialise(self._pieces(pickups))
        gap = F.expr(f"INTERVAL {self.gap} SECONDS")
        month_ranges_df = partial_sessions.select(
            to_month_index(F.col("first_ts") - gap),
            to_month_index(F.col("last_ts") + gap),
        )
        month_ranges = month_ranges_df.distinct().collect()
        affected_partitions = [
            (first_month, last_month)
            for first_month, last_month in self.table.partitions()
            if any(
                first_month <= end and start <= last_month
                for start, end in month_ranges
            )
        ]
        merged = self._chain(
            self.table.read(affected_partitions)
            .drop(*MONTH_COLUMNS)
            .unionByName(partial_sessions)
        )
        months = {
            "first_month": to_month_index("first_ts"),
            "last_month": to_month_index("last_ts"),
        }
        self.table.commit(
            merged.withColumns(months), delivery, replacing=affected_partitions
        )

    def spells(self) -> DataFrame:
        """Return open and closed sessions as ``stand_id``, ``first_ts``, ``last_ts`` and ``n``."""
        return self.table.read().drop(*MONTH_COLUMNS)

    def _pieces(self, pickups: DataFrame) -> DataFrame:
        """Pre-aggregate pickups into one partial session per stand and ``gap``-second bucket.

        This limits skew: even a busy stand sends at most one row per bucket to the window in
        ``_chain``.
        """
        time_bucket = F.floor(to_epoch_seconds("ts") / max(self.gap, 1)).alias("slot")
        return (
            self.grid.candidates(pickups)
            .filter(self.circles.holds(Point.of()))
            .groupBy(F.col("shape_id").alias("stand_id"), time_bucket)
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n"),
            )
            .drop("slot")
        )

    def _chain(self, sessions: DataFrame) -> DataFrame:
        """Merge each stand's sessions that overlap or are at most ``gap`` seconds apart."""
        window = Window.partitionBy("stand_id").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            to_epoch_seconds("first_ts") - to_epoch_seconds(previous_end) > self.gap
        )
        return (
            sessions.withColumn("breaks", is_new_session)
            .withColumn("spell", F.count_if("breaks").over(window))
            .groupBy("stand_id", "spell")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n").alias("n"),
            )
        )
