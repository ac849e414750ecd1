"""Run the incremental and streaming jobs by replaying stored tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.jobs.maintenance import merge_feed_batch
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables, table_path
from quadrat.sources.cube_store import CubeStore
from quadrat.streaming.crossings import AreaCrossings
from quadrat.streaming.hot_cells import LiveHotCells
from quadrat.streaming.hourly import LiveZoneCounts, SurgeAlerts
from quadrat.streaming.ingest import TripIngest
from quadrat.streaming.runner import DeliveryFiles
from quadrat.streaming.spells import StandSessions
from quadrat.workspace import make_unique_path

NUM_DELIVERIES = 3


def cube_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube from historical trips, merge each feed batch, and return the cell counts."""
    tables = Tables(spark, data_dir)
    store = CubeStore(spark, make_unique_path(spark, "cube"))
    store.build(tables.pickups())
    for batch_index, messages in enumerate(
        _split_into_deliveries(spark, data_dir, "trip_feed").batches()
    ):
        merge_feed_batch(store, messages, f"feed-{batch_index}")
    return store.counts()


CUBE_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.TRIPS}, {sql.FEED},
events AS (
    SELECT cx, cy, ts, NULL AS msg_id FROM trips
    UNION ALL SELECT DISTINCT cx, cy, ts, msg_id FROM feed)
SELECT cx, cy, day(ts) AS cz, count(*) AS n, count(msg_id) AS added
FROM events WHERE ts IS NOT NULL AND {sql.IN_AREA} GROUP BY ALL
"""


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a typed table that holds each valid message exactly once."""
    job = TripIngest(spark, make_unique_path(spark, "trip-ingest"))
    job.start(
        _split_into_deliveries(spark, data_dir, "trip_feed").stream()
    ).awaitTermination()
    return job.trips.read()


STREAM_TRIP_INGEST_SQL = f"""
WITH {sql.FEED}
SELECT DISTINCT msg_id, ts AS pickup_ts, x, y, received_at > ts + INTERVAL 24 HOUR AS is_late
FROM feed WHERE ts IS NOT NULL AND x IS NOT NULL
"""


def stream_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips, refreshing the top 50 hot cells after each micro-batch."""
    job = LiveHotCells(spark, make_unique_path(spark, "live-hot-cells"))
    job.start(_read_trip_stream(spark, data_dir)).awaitTermination()
    return job.hottest.read()


STREAM_HOT_CELLS_SQL = f"""
WITH {sql.TRIPS}, {sql.scored_cells()}
SELECT rank, cx, cy, cz, n, score FROM scored WHERE rank <= 50
"""


def stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into hourly pickup counts per zone, updating the counts for late data."""
    job = LiveZoneCounts(
        spark, make_unique_path(spark, "live-zones"), Tables(spark, data_dir).zones()
    )
    job.start(_read_trip_stream(spark, data_dir)).awaitTermination()
    return job.counts()


STREAM_ZONE_HOURLY_SQL = f"""
WITH {sql.TRIPS}, {sql.ZONES}
SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS n
FROM zones r JOIN pickups p ON {sql.CONTAINS} GROUP BY ALL
"""


def stream_stand_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into session windows per taxi stand, with a ten-minute inactivity gap."""
    stands = Tables(spark, data_dir).stands()
    job = StandSessions(
        spark, make_unique_path(spark, "spells"), stands, radius=0.001, gap=600
    )
    job.start(_read_trip_stream(spark, data_dir)).awaitTermination()
    return job.spells()


STREAM_STAND_SPELLS_SQL = f"""
WITH {sql.TRIPS}, {sql.STANDS},
visits AS (
    SELECT stand_id, ts,
           ts > lag(ts) OVER (PARTITION BY stand_id ORDER BY ts) + INTERVAL 600 SECOND AS breaks
    FROM stands s, pickups p WHERE {sql.distance("s", "p")} <= 0.001),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY stand_id ORDER BY ts) AS spell
    FROM visits)
SELECT stand_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM numbered GROUP BY stand_id, spell
"""


def stream_cell_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips and alert on cells whose pickup count at least triples hour over hour."""
    job = SurgeAlerts(spark, make_unique_path(spark, "surges"))
    job.start(_read_trip_stream(spark, data_dir)).awaitTermination()
    return job.alerts()


STREAM_CELL_SURGES_SQL = f"""
WITH {sql.TRIPS},
hourly AS (
    SELECT cx, cy, date_trunc('hour', ts) AS hour_start, count(*) AS n
    FROM pickups WHERE {sql.IN_AREA} GROUP BY ALL)
SELECT a.*, coalesce(b.n, 0) AS previous_n
FROM hourly a LEFT JOIN hourly b
  ON b.cx = a.cx AND b.cy = a.cy AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
WHERE a.n >= 3 AND a.n >= 3 * previous_n
"""


def stream_area_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landmark edits and emit an event when a landmark enters or leaves a postal area."""
    tables = Tables(spark, data_dir)
    job = AreaCrossings(
        spark, make_unique_path(spark, "crossings"), tables.landmarks(), tables.areas()
    )
    job.start(
        _split_into_deliveries(spark, data_dir, "landmark_edits").stream()
    ).awaitTermination()
    return job.crossings().withColumnsRenamed(
        {"shape_id": "area_id", "point_id": "landmark_id"}
    )


STREAM_AREA_CROSSINGS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
usable AS (
    SELECT DISTINCT *, {sql.point("point_text")} FROM landmark_edits
    WHERE landmark_id IS NOT NULL AND edited_at IS NOT NULL
      AND (edit_type = 'delete' OR edit_type = 'put' AND x IS NOT NULL)),
edits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY edited_at, edit_id) AS step
    FROM usable),
states AS (
    SELECT landmark_id, 0 AS step, x, y FROM points
    UNION ALL SELECT landmark_id, step, x, y FROM edits WHERE edit_type = 'put'),
held AS MATERIALIZED (SELECT landmark_id, step, area_id FROM areas r JOIN states p ON {sql.CONTAINS}),
held_before AS (SELECT landmark_id, step + 1 AS step, area_id FROM held),
changes AS (
    SELECT *, 'enter' AS crossing FROM (FROM held EXCEPT FROM held_before)
    UNION ALL SELECT *, 'leave' FROM (FROM held_before EXCEPT FROM held))
SELECT edit_id, area_id, landmark_id, edited_at, crossing
FROM changes JOIN edits USING (landmark_id, step)
"""


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_into_deliveries(
        spark, data_dir, "taxi_trips", "pickup_time", "pickup_point"
    ).stream()


def _split_into_deliveries(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DeliveryFiles:
    return DeliveryFiles.of(
        spark, table_path(data_dir, table_name), NUM_DELIVERIES, *columns
    )
