"""Ingestion and data quality checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.jobs.ingest import ingest_points, ingest_rectangles, ingest_trips
from quadrat.jobs.trip_archive import build_trip_archive
from quadrat.operators.cube import Cube
from quadrat.operators.quality import audit_trips
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables, table_path
from quadrat.workspace import make_unique_path


def point_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landmarks as typed points and quarantine malformed records."""
    points = ingest_points(
        spark, table_path(data_dir, "landmarks"), make_unique_path(spark, "points")
    )
    return points.withColumnRenamed("point_id", "landmark_id")


POINT_INGEST_SQL = f"""
SELECT landmark_id, {sql.point("point_text")}, x IS NOT NULL AS valid FROM landmarks
"""


def rectangle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest postal areas as min/max bounding boxes and quarantine malformed records."""
    areas_path = table_path(data_dir, "postal_areas")
    output_path = make_unique_path(spark, "rectangles")
    boxes = ingest_rectangles(spark, areas_path, output_path)
    return boxes.withColumnRenamed("shape_id", "area_id").drop("rect_text")


RECTANGLE_INGEST_SQL = f"""
WITH {sql.AREAS}
SELECT area_id, min_x, min_y, max_x, max_y, min_x IS NOT NULL AS valid
FROM postal_areas LEFT JOIN areas USING (area_id)
"""


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip feed lines as typed pickups and quarantine malformed records."""
    return ingest_trips(
        spark, table_path(data_dir, "trip_feed"), make_unique_path(spark, "trips")
    )


TRIP_INGEST_SQL = f"""
WITH {sql.FEED}
SELECT msg_id, ts AS pickup_ts, x, y, ts IS NOT NULL AND x IS NOT NULL AS valid FROM feed
"""


def trip_archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive trips in the study area by day, returning each record's status."""
    trips_path = table_path(data_dir, "taxi_trips")
    output_path = make_unique_path(spark, "trips")
    return build_trip_archive(
        spark, trips_path, f"{output_path}/archive", f"{output_path}/quarantine"
    )


TRIP_ARCHIVE_BUILD_SQL = f"""
WITH {sql.TRIPS},
usable AS (
    SELECT trip_id, min(trip_id) OVER equals AS kept_id, ts AS pickup_ts, x, y
    FROM pickups WHERE {sql.IN_AREA}
    WINDOW equals AS (PARTITION BY fleet, pickup_time, dropoff_time, passengers, miles,
                                   pickup_point, dropoff_point, fare, remark))
SELECT trip_id,
       CASE WHEN t.ts IS NULL OR t.x IS NULL THEN 'invalid' WHEN kept_id IS NULL THEN 'outside'
            WHEN kept_id < trip_id THEN 'resent' ELSE 'kept' END AS status,
       kept_id, pickup_ts, u.x, u.y
FROM trips t LEFT JOIN usable u USING (trip_id)
"""


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per fleet that are malformed, outside the study area, late or duplicated."""
    return audit_trips(Tables(spark, data_dir).raw("taxi_trips"), Cube())


TRIP_QUALITY_REPORT_SQL = f"""
WITH {sql.TRIPS}
SELECT fleet, count(*) AS n, count(*) - count(ts) AS bad_time, count(*) - count(x) AS bad_point,
       count(*) FILTER (NOT ({sql.IN_AREA})) AS outside,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late,
       count(*) - count(DISTINCT (pickup_time, dropoff_time, passengers, miles, pickup_point,
                                  dropoff_point, fare, remark)) AS repeats
FROM trips GROUP BY fleet
"""
