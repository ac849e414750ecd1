"""Exactly-once ingestion of raw trip messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import is_late
from quadrat.sources.batch_table import BatchTable
from quadrat.sources.message_ledger import MessageLedger
from quadrat.sources.records import validate_pickups
from quadrat.sources.snapshots import Delivery
from quadrat.streaming.runner import start_stream

TRIP_SCHEMA = (
    "msg_id long, pickup_ts timestamp_ntz, x double, y double, is_late boolean"
)
MESSAGE_SCHEMA = "msg_id long, received_at timestamp_ntz, raw_line string"


class TripIngest:
    """Deduplicates messages, appending valid ones to ``trips`` and the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.ledger = MessageLedger(spark, f"{folder}/ledger")
        self.trips = BatchTable(spark, f"{folder}/trips", TRIP_SCHEMA)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", MESSAGE_SCHEMA)

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream with columns ``msg_id``, ``received_at`` and ``raw_line``."""
        return start_stream(messages, self.update, self.folder, trigger_interval)

    def update(self, messages: DataFrame, delivery: Delivery) -> None:
        """Deduplicate, validate and write one micro-batch."""
        validated = validate_pickups(self.ledger.claim(messages, delivery))
        trips = validated.filter("valid").withColumn(
            "is_late", is_late("pickup_ts", "received_at")
        )
        self.trips.write(trips, delivery)
        self.quarantine.write(validated.filter("NOT valid"), delivery)
