"""Deduplicate an at-least-once feed by tracking the ids of ingested messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators.skew import bounded_lookup_join
from quadrat.sources.batch_table import BatchTable
from quadrat.sources.snapshots import Delivery
from quadrat.workspace import materialise

SCHEMA = "msg_id long, period int"
PERIOD_DAYS = 16


class MessageLedger:
    """Stores every message id with the delivery that first contained it.

    A redelivered message matches the original in all columns, including ``received_at``. Ids are
    partitioned by period of that timestamp, so a delivery is checked only against the periods and
    id ranges it covers. This detects arbitrarily late duplicates without unbounded executor state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, SCHEMA, "period")

    def claim(self, messages: DataFrame, delivery: Delivery) -> DataFrame:
        """Record and return the deduplicated messages not seen in any other delivery.

        Retrying the same delivery returns the same messages, so a job that fails after recording
        them can still finish processing them.
        """
        period = F.expr(f"int(unix_date(date(received_at)) DIV {PERIOD_DAYS})").alias(
            "period"
        )
        by_period = messages.groupBy(period)
        id_ranges = by_period.agg(
            F.min("msg_id"), F.max("msg_id"), F.count("*")
        ).collect()
        id_filter = " OR ".join(
            f"msg_id BETWEEN {low} AND {high}" for _, low, high, _ in id_ranges
        )
        stored_df = self.table.read(
            [row.period for row in id_ranges], other_than=delivery
        )
        candidate_ids = stored_df.filter(id_filter or "false").select("msg_id")
        max_rows = sum(row_count for *_, row_count in id_ranges)
        seen_ids = bounded_lookup_join(
            candidate_ids, messages.select("msg_id").distinct(), ["msg_id"], max_rows
        )
        new_df = materialise(
            messages.dropDuplicates(["msg_id"]).join(seen_ids, "msg_id", "left_anti")
        )
        self.table.write(new_df.select("msg_id", period), delivery)
        return new_df
