"""Test that streaming jobs handle late and duplicate data and recover from mid-batch failures."""

from datetime import datetime

import pytest

from quadrat.operators.zones import Zones
from quadrat.streaming.crossings import AreaCrossings
from quadrat.streaming.hot_cells import LiveHotCells
from quadrat.streaming.hourly import LiveZoneCounts, SurgeAlerts
from quadrat.streaming.ingest import TripIngest
from quadrat.streaming.runner import DeliveryFiles, start_stream
from quadrat.streaming.spells import StandSessions
from quadrat.workspace import create_small_df
from tests.samples import (
    BOX_SCHEMA,
    EDIT_SCHEMA,
    MESSAGE_SCHEMA,
    POINTS,
    make_message,
    create_df_with_ids,
    rows,
    stop_at_commit,
)

TRIPS = "pickup_time string, pickup_point string"
CELL = (-7400, 4070)


class LandingDirectory:
    """A directory of Parquet batches used as a streaming file source."""

    def __init__(self, spark, path, schema=TRIPS):
        self.spark = spark
        self.path = str(path / "inbox")
        self.schema = schema

    def deliver(self, records):
        create_small_df(self.spark, records, self.schema).write.mode("append").parquet(
            self.path
        )

    def deliver_pickups(self, *times):
        self.deliver([(f"2009-{time}:00", "(-73.995,40.705)") for time in times])

    def drain(self, job):
        job.start(
            self.spark.readStream.schema(self.schema).parquet(self.path)
        ).awaitTermination()


@pytest.mark.parametrize("parts", [1, 5])
def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path, parts):
    batches, table_path = [], str(tmp_path / "table")
    spark.range(100, numPartitions=parts).write.parquet(table_path)
    source_files = DeliveryFiles.of(spark, table_path, 3)
    assert (source_files.folder == table_path) == (parts >= 3)
    stream_df = source_files.stream()
    query = start_stream(
        stream_df, lambda batch_df, _: batches.append(rows(batch_df)), str(tmp_path)
    )
    query.awaitTermination()
    assert len(batches) > 1
    assert sorted(row for batch in batches for row in batch) == rows(spark.range(100))


@pytest.mark.parametrize("failing_commit", [2, 3])
def test_ingests_each_message_exactly_once(spark, tmp_path, failing_commit):
    landing_dir = LandingDirectory(spark, tmp_path, MESSAGE_SCHEMA)
    job = TripIngest(spark, str(tmp_path))
    landing_dir.deliver(
        [
            make_message(1, day=1),
            make_message(1, day=1),
            make_message(2, day=1, place=""),
        ]
    )
    landing_dir.drain(job)
    landing_dir.deliver([make_message(3, day=30), make_message(4, day=30, place="")])
    landing_dir.deliver([make_message(1, day=1), make_message(2, day=1, place="")])
    with stop_at_commit(failing_commit):
        landing_dir.drain(job)
    landing_dir.drain(job)
    assert rows(job.trips.read(), "msg_id") == [(1,), (3,)]
    assert rows(job.quarantine.read(), "msg_id") == [(2,), (4,)]


def test_batch_appends_partitions_without_modifying_existing_files(spark, tmp_path):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "job").rglob("*.parquet")
        }

    landing_dir = LandingDirectory(spark, tmp_path, MESSAGE_SCHEMA)
    job = TripIngest(spark, str(tmp_path / "job"))
    landing_dir.deliver([make_message(1, day=1)])
    landing_dir.drain(job)
    mtimes_before = get_file_mtimes()
    landing_dir.deliver([make_message(2, day=1)])
    landing_dir.drain(job)
    assert mtimes_before.items() < get_file_mtimes().items() and not list(
        (tmp_path / "job").rglob("*.json")
    )
    trips_df = spark.read.parquet(job.trips.path)
    assert rows(trips_df, "msg_id", "delivery") == [(1, "stream-0"), (2, "stream-1")]


def test_late_edit_retracts_crossing(spark, tmp_path):
    def make_upsert(edit_id, month, location):
        return edit_id, 0, datetime(2009, month, 1), "put", location, None

    initial_points_df = create_df_with_ids(spark, [(9.0, 9.0)], POINTS)
    area_df = create_df_with_ids(spark, [(0, 0, 2, 2)], BOX_SCHEMA)
    landing_dir = LandingDirectory(spark, tmp_path, EDIT_SCHEMA)
    job = AreaCrossings(spark, str(tmp_path), initial_points_df, area_df)
    landing_dir.deliver([make_upsert(1, 2, "1,1"), make_upsert(2, 3, "5,5")])
    landing_dir.drain(job)
    assert rows(job.crossings(), "edit_id", "crossing") == [(1, "enter"), (2, "leave")]

    landing_dir.deliver([make_upsert(3, 1, "2,2"), make_upsert(1, 2, "1,1")])
    with stop_at_commit(2):
        landing_dir.drain(job)
    landing_dir.drain(job)
    assert rows(job.crossings(), "edit_id", "crossing") == [(2, "leave"), (3, "enter")]


def test_new_batch_refreshes_hot_cells(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path)
    job = LiveHotCells(spark, str(tmp_path), k=1)
    landing_dir.deliver_pickups("01-10 08:00")
    landing_dir.drain(job)
    landing_dir.deliver_pickups("01-20 08:00", "02-20 09:00")
    with stop_at_commit(1):
        landing_dir.drain(job)
    assert rows(job.hottest.read(), "cz", "n") == [(10, 1)]
    landing_dir.drain(job)
    assert rows(job.hottest.read(), "cz", "n") == [(20, 2)]


def test_late_trips_update_zone_counts(spark, tmp_path):
    zones = Zones(create_df_with_ids(spark, [(-74.0, 40.7, -73.9, 40.8)], BOX_SCHEMA))
    landing_dir = LandingDirectory(spark, tmp_path)
    job = LiveZoneCounts(spark, str(tmp_path), zones)
    landing_dir.deliver_pickups("01-10 08:10", "03-10 08:10")
    landing_dir.drain(job)
    landing_dir.deliver_pickups("01-10 08:59")
    with stop_at_commit(1):
        landing_dir.drain(job)
    landing_dir.drain(job)
    assert rows(job.counts()) == [
        (0, datetime(2009, 1, 10, 8), 2),
        (0, datetime(2009, 3, 10, 8), 1),
    ]


def test_late_trips_retract_alert_in_next_month(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path)
    job = SurgeAlerts(spark, str(tmp_path))
    landing_dir.deliver_pickups("01-31 23:10", *["02-01 00:30"] * 3)
    landing_dir.drain(job)
    assert rows(job.alerts()) == [(*CELL, datetime(2009, 2, 1), 3, 1)]

    landing_dir.deliver_pickups("01-31 23:20")
    with stop_at_commit(2):
        landing_dir.drain(job)
    landing_dir.drain(job)
    assert rows(job.alerts()) == []


def test_late_trip_merges_sessions_across_months(spark, tmp_path):
    stands_df = create_df_with_ids(spark, [(-73.995, 40.705)], POINTS)
    landing_dir = LandingDirectory(spark, tmp_path)
    job = StandSessions(spark, str(tmp_path), stands_df, 0.001, gap=600)
    landing_dir.deliver_pickups("01-31 23:45", "02-01 00:05", "03-15 12:00")
    landing_dir.drain(job)
    assert job.spells().count() == 3

    landing_dir.deliver_pickups("01-31 23:55")
    with stop_at_commit(1):
        landing_dir.drain(job)
    landing_dir.drain(job)
    landing_dir.deliver_pickups("02-01 00:15")
    landing_dir.drain(job)
    assert rows(job.spells()) == [
        (0, datetime(2009, 1, 31, 23, 45), datetime(2009, 2, 1, 0, 15), 4),
        (0, datetime(2009, 3, 15, 12), datetime(2009, 3, 15, 12), 1),
    ]
