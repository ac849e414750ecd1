"""Envelope queries, kNN queries and grouped spatial joins, with and without a persisted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.jobs import searches as jobs
from quadrat.operators.members import build_member_pages
from quadrat.operators.regions import Regions
from quadrat.operators.shapes import Rectangles
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables, table_path
from quadrat.workspace import make_unique_path

# Standard query parameters: the envelope as x1, y1, x2, y2, the kNN query point and number of
# neighbours, and the circle radius.
ENVELOPE = "-113.79,32.99,-109.73,35.08"
SEARCH_POINT = "-109.73,35.08"
NUM_NEIGHBOURS = 5
CIRCLE_RADIUS = 0.1

MEMBERS_PER_PAGE = 1024


def envelope_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks strictly inside the envelope, using a full scan."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "envelope")
    matches = jobs.run_envelope_search(spark, landmarks_path, ENVELOPE, output_path)
    return matches.withColumnRenamed("point_id", "landmark_id")


def envelope_query_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landmarks by tile, then run the envelope query on the intersecting tiles only."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "envelope")
    matches = jobs.run_envelope_search(
        spark, landmarks_path, ENVELOPE, output_path, _with_new_index(spark)
    )
    return matches.withColumnRenamed("point_id", "landmark_id")


ENVELOPE_QUERY_SQL = f"""
WITH {sql.POINTS}
SELECT landmark_id, x, y FROM points
WHERE -113.79 < x AND x < -109.73 AND 32.99 < y AND y < 35.08
"""


def knn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five landmarks nearest to the query point, using a full scan."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "nearest")
    neighbours = jobs.run_nearest_search(
        spark, landmarks_path, SEARCH_POINT, NUM_NEIGHBOURS, output_path
    )
    return neighbours.withColumnRenamed("point_id", "landmark_id")


def knn_query_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landmarks by tile, then find the five nearest using tile pruning."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "nearest")
    read_options = _with_new_index(spark)
    neighbours = jobs.run_nearest_search(
        spark, landmarks_path, SEARCH_POINT, NUM_NEIGHBOURS, output_path, read_options
    )
    return neighbours.withColumnRenamed("point_id", "landmark_id")


KNN_QUERY_SQL = f"""
WITH {sql.POINTS},
measured AS (SELECT landmark_id, x, y, {sql.distance_to(-109.73, 35.08)} AS distance FROM points p)
SELECT row_number() OVER (ORDER BY distance, landmark_id)::INT AS rank, *
FROM measured QUALIFY rank <= 5
"""


def range_join_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landmarks strictly inside each postal area, using a region-partitioned join."""
    landmarks_path = table_path(data_dir, "landmarks")
    areas_path = table_path(data_dir, "postal_areas")
    members = jobs.list_rectangle_members(
        spark, landmarks_path, areas_path, make_unique_path(spark, "members")
    )
    return members.withColumnRenamed("shape_id", "area_id")


RANGE_JOIN_GROUPED_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT area_id, count(*) AS n, string_agg(landmark_id, ',' ORDER BY landmark_id) AS member_ids
FROM areas r JOIN points p ON {sql.CONTAINS_STRICTLY} GROUP BY area_id
"""


def area_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each postal area's landmarks in pages of 1024 to limit row size in dense areas."""
    tables = Tables(spark, data_dir)
    areas = Rectangles.of(tables.areas(), strict=True)
    pages = build_member_pages(
        Regions.build(tables.landmarks()), areas, MEMBERS_PER_PAGE
    )
    return pages.withColumnRenamed("shape_id", "area_id")


AREA_MEMBER_PAGES_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
members AS (
    SELECT area_id, landmark_id, row_number() OVER (PARTITION BY area_id ORDER BY landmark_id) AS i
    FROM areas r JOIN points p ON {sql.CONTAINS_STRICTLY})
SELECT area_id, (i - 1) // 1024 AS page, count(*) AS n,
       string_agg(landmark_id, ',' ORDER BY landmark_id) AS member_ids
FROM members GROUP BY area_id, page
"""


def range_join_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landmarks by region, then count those strictly inside each postal area."""
    landmarks_path = table_path(data_dir, "landmarks")
    areas_path = table_path(data_dir, "postal_areas")
    output_path = make_unique_path(spark, "member-counts")
    read_options = _with_new_index(spark)
    counts = jobs.count_rectangle_members(
        spark, landmarks_path, areas_path, output_path, read_options
    )
    return counts.withColumnRenamed("shape_id", "area_id")


RANGE_JOIN_INDEXED_SQL = f"SELECT area_id, n FROM ({RANGE_JOIN_GROUPED_SQL})"


def circle_join_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landmarks within a radius of each landmark, using a region-partitioned join."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "members")
    members = jobs.list_circle_members(
        spark, landmarks_path, landmarks_path, CIRCLE_RADIUS, output_path
    )
    return members.withColumnRenamed("shape_id", "centre_id")


CIRCLE_JOIN_GROUPED_SQL = f"""
WITH {sql.POINTS}
SELECT c.landmark_id AS centre_id, count(*) AS n,
       string_agg(p.landmark_id, ',' ORDER BY p.landmark_id) AS member_ids
FROM points c, points p WHERE {sql.distance("c", "p")} <= 0.1 GROUP BY centre_id
"""


def circle_join_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landmarks by region, then count those within a radius of each landmark."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "member-counts")
    read_options = _with_new_index(spark)
    counts = jobs.count_circle_members(
        spark, landmarks_path, landmarks_path, CIRCLE_RADIUS, output_path, read_options
    )
    return counts.withColumnRenamed("shape_id", "centre_id")


CIRCLE_JOIN_INDEXED_SQL = f"SELECT centre_id, n FROM ({CIRCLE_JOIN_GROUPED_SQL})"


def _with_new_index(spark: SparkSession) -> jobs.ReadOptions:
    return jobs.ReadOptions(index=make_unique_path(spark, "index"))
