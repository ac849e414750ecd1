"""Hourly aggregations that handle late data: live zone counts and cell surge alerts.

The counts are kept in tables partitioned by month, not in executor state. Each micro-batch rewrites
only the affected months, so trips can arrive arbitrarily late without being dropped by a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import to_epoch_seconds, hour_start, to_month_index
from quadrat.operators.cube import Cube
from quadrat.operators.zones import Zones
from quadrat.sources.records import valid_pickups
from quadrat.sources.snapshots import Delivery, SnapshotTable
from quadrat.streaming.runner import start_stream
from quadrat.workspace import materialise

ALERT_SCHEMA = (
    "cx long, cy long, hour_start timestamp_ntz, n long, previous_n long, month int"
)


class HourlyCounts:
    """Stores an event count ``n`` per key and ``hour_start``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.group = [*keys, "hour_start", "month"]
        schema = (
            f"{' long, '.join(keys)} long, hour_start timestamp_ntz, n long, month int"
        )
        self.table = SnapshotTable(spark, path, schema, ["month"])

    def add(self, events: DataFrame, delivery: Delivery) -> list[int]:
        """Add ``events`` to the counts and return their months. Idempotent per ``delivery``."""
        hourly_df = events.withColumns(
            {"hour_start": hour_start("ts"), "month": to_month_index("ts")}
        )
        new_counts = materialise(
            hourly_df.groupBy(*self.group).agg(F.count("*").alias("n"))
        )
        months = new_counts.select("month").distinct().collect()
        all_counts = self.table.read(months).unionByName(new_counts)
        self.table.commit(
            all_counts.groupBy(*self.group).agg(F.sum("n").alias("n")), delivery, months
        )
        return [row.month for row in months]


class LiveZoneCounts:
    """Maintains pickup counts per zone and hour."""

    def __init__(self, spark: SparkSession, folder: str, zones: Zones) -> None:
        self.folder = folder
        self.zones = zones
        self.hourly = HourlyCounts(spark, f"{folder}/counts", ["zone_id"])

    def start(
        self, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw trips."""
        pickups = valid_pickups(trips).select("x", "y", "ts")
        return start_stream(pickups, self.update, self.folder, trigger_interval)

    def update(self, pickups: DataFrame, delivery: Delivery) -> None:
        """Add one micro-batch to the counts."""
        self.hourly.add(self.zones.holding(pickups), delivery)

    def counts(self) -> DataFrame:
        """Return the current counts as ``zone_id``, ``hour_start`` and ``n``."""
        return self.hourly.table.read().drop("month")


class SurgeAlerts:
    """Maintains alerts for cells whose hourly pickup count surges.

    A surge is a count of at least ``min_pickups`` and at least ``surge_factor`` times the previous
    hour's count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cube: Cube = Cube(),
        min_pickups: int = 3,
        surge_factor: float = 3,
    ) -> None:
        self.folder = folder
        self.cube = cube
        self.is_surge = (F.col("n") >= min_pickups) & (
            F.col("n") >= surge_factor * F.col("previous_n")
        )
        self.hourly = HourlyCounts(spark, f"{folder}/counts", ["cx", "cy"])
        self.table = SnapshotTable(spark, f"{folder}/alerts", ALERT_SCHEMA, ["month"])

    def start(
        self, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw trips."""
        pickups = valid_pickups(trips).select("x", "y", "ts")
        return start_stream(pickups, self.update, self.folder, trigger_interval)

    def update(self, pickups: DataFrame, delivery: Delivery) -> None:
        """Add one micro-batch and recompute the alerts for its months, retracting stale ones.

        The last hour of a month is the baseline for the first hour of the next, so the following
        month is recomputed too.
        """
        months = self.hourly.add(
            self.cube.with_place(pickups).filter(self.cube.in_area()), delivery
        )
        affected_months = {month + offset for month in months for offset in (0, 1)}
        counts = self.hourly.table.read(
            (month - offset,) for month in affected_months for offset in (0, 1)
        )
        cell_window = Window.partitionBy("cx", "cy").orderBy(
            to_epoch_seconds("hour_start")
        )
        previous_n = F.coalesce(
            F.sum("n").over(cell_window.rangeBetween(-3600, -3600)), F.lit(0)
        )
        alerts = counts.withColumn("previous_n", previous_n).filter(
            self.is_surge & F.col("month").isin(affected_months)
        )
        self.table.commit(
            alerts, delivery, replacing=[(month,) for month in affected_months]
        )

    def alerts(self) -> DataFrame:
        """Return the current alerts as ``cx``, ``cy``, ``hour_start``, ``n`` and ``previous_n``."""
        return self.table.read().drop("month")
