"""Geometry operations on circles, triangles and postal areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.operators import overlaps, shapes, triangles
from quadrat.operators.coverage import compute_coverage_by_degree
from quadrat.operators.hot_areas import score_areas
from quadrat.plans import plain_sql as sql
from quadrat.plans.searches import CIRCLE_RADIUS
from quadrat.plans.tables import Tables


def buffer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a circular buffer and its bounding box for each landmark."""
    landmarks = (
        Tables(spark, data_dir)
        .landmarks()
        .selectExpr("point_id AS landmark_id", "x", "y")
    )
    return shapes.buffer_points(landmarks, CIRCLE_RADIUS)


BUFFER_POINTS_SQL = f"""
WITH {sql.POINTS}
SELECT landmark_id, x, y, 1e-1 AS radius,
       x - radius AS min_x, y - radius AS min_y, x + radius AS max_x, y + radius AS max_y
FROM points
"""


def triangle_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each survey triangle in square degrees."""
    survey_triangles = Tables(spark, data_dir).raw("survey_triangles")
    return triangles.with_area(survey_triangles).select("triangle_id", "area")


FINITE_CORNERS = " AND ".join(f"isfinite({name})" for name in triangles.CORNER_COLUMNS)

TRIANGLE_AREA_SQL = f"""
SELECT triangle_id,
       CASE WHEN {FINITE_CORNERS}
            THEN abs(5e-1 * (x1 * (y2 - y3) + x2 * (y3 - y1) + x3 * (y1 - y2))) END AS area
FROM survey_triangles
"""


def point_in_triangle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each survey triangle to the landmarks inside it or on its boundary."""
    tables = Tables(spark, data_dir)
    survey_triangles = tables.raw("survey_triangles").withColumnRenamed(
        "triangle_id", "shape_id"
    )
    pairs = triangles.triangle_join(survey_triangles, tables.landmarks().drop("kind"))
    return pairs.selectExpr("shape_id AS triangle_id", "point_id AS landmark_id")


POINT_IN_TRIANGLE_JOIN_SQL = f"""
WITH {sql.POINTS},
sides AS (
    SELECT triangle_id, landmark_id,
           (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS ab,
           (x3 - x2) * (y - y2) - (y3 - y2) * (x - x2) AS bc,
           (x1 - x3) * (y - y3) - (y1 - y3) * (x - x3) AS ca
    FROM survey_triangles, points
    WHERE {FINITE_CORNERS} AND (x2 - x1) * (y3 - y1) - (y2 - y1) * (x3 - x1) != 0
      AND x BETWEEN least(x1, x2, x3) AND greatest(x1, x2, x3)
      AND y BETWEEN least(y1, y2, y3) AND greatest(y1, y2, y3))
SELECT triangle_id, landmark_id FROM sides
WHERE (ab >= 0 AND bc >= 0 AND ca >= 0) OR (ab <= 0 AND bc <= 0 AND ca <= 0)
"""


def uncovered_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks not covered by any postal area."""
    tables = Tables(spark, data_dir)
    uncovered = overlaps.find_uncovered_points(
        tables.landmarks().drop("kind"), tables.areas()
    )
    return uncovered.withColumnRenamed("point_id", "landmark_id")


UNCOVERED_LANDMARKS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT landmark_id, x, y FROM points p WHERE NOT EXISTS (SELECT 1 FROM areas r WHERE {sql.CONTAINS})
"""


def area_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of postal areas that overlap or touch and so may double-count landmarks."""
    return overlaps.overlap_join(Tables(spark, data_dir).areas())


AREA_OVERLAP_JOIN_SQL = f"""
WITH {sql.AREAS}
SELECT a.area_id AS left_id, b.area_id AS right_id,
       (least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x))
           * (least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y)) AS overlap_area,
       (a.min_x <= b.min_x AND b.max_x <= a.max_x AND a.min_y <= b.min_y AND b.max_y <= a.max_y)
       OR (b.min_x <= a.min_x AND a.max_x <= b.max_x AND b.min_y <= a.min_y AND a.max_y <= b.max_y)
           AS nested
FROM areas a JOIN areas b ON {sql.INTERSECTS} AND a.area_id < b.area_id
"""


def area_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal areas that overlap or touch into connected components."""
    groups = overlaps.dissolve(Tables(spark, data_dir).areas())
    return groups.withColumnRenamed("shape_id", "area_id")


AREA_DISSOLVE_SQL = f"""
WITH RECURSIVE {sql.AREAS},
links AS MATERIALIZED (
    SELECT a.area_id AS node, b.area_id AS other FROM areas a JOIN areas b ON {sql.INTERSECTS}),
{sql.COMPONENTS}
SELECT node AS area_id, component AS group_id,
       count(*) OVER (PARTITION BY component) AS group_size
FROM components
"""


def area_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered by at least one and at least two postal areas per 1-degree tile."""
    return compute_coverage_by_degree(Tables(spark, data_dir).areas())


AREA_COVERAGE_MAP_SQL = f"""
WITH {sql.AREAS},
pieces AS MATERIALIZED (
    SELECT tx, ty, greatest(min_x, tx) AS x1, least(max_x, tx + 1) AS x2,
           greatest(min_y, ty) AS y1, least(max_y, ty + 1) AS y2
    FROM areas JOIN range(-180, 180) across(tx) ON greatest(min_x, tx) < least(max_x, tx + 1)
               JOIN range(-90, 90) up(ty) ON greatest(min_y, ty) < least(max_y, ty + 1)),
slabs AS (
    SELECT *, lead(west) OVER (PARTITION BY tx, ty ORDER BY west) AS east
    FROM (SELECT DISTINCT tx, ty, unnest([x1, x2]) AS west FROM pieces)),
edges AS (
    SELECT tx, ty, west, east, unnest([y1, y2]) AS y, unnest([1, -1]) AS change
    FROM slabs JOIN pieces USING (tx, ty) WHERE x1 <= west AND east <= x2),
patches AS (
    SELECT tx, ty, (east - west) * (lead(y) OVER upwards - y) AS size,
           sum(change) OVER upwards AS depth
    FROM edges WINDOW upwards AS (PARTITION BY tx, ty, west ORDER BY y))
SELECT tx, ty, pieces, sum(if(depth >= 1, size, 0)) AS covered,
       sum(if(depth >= 2, size, 0)) AS overlapped
FROM patches JOIN (SELECT tx, ty, count(*) AS pieces FROM pieces GROUP BY ALL) USING (tx, ty)
GROUP BY ALL
"""


def area_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Getis-Ord z-scores of landmark counts; intersecting postal areas are neighbours."""
    tables = Tables(spark, data_dir)
    return score_areas(tables.areas(), tables.landmarks()).withColumnRenamed(
        "shape_id", "area_id"
    )


AREA_HOT_SPOTS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
counted AS MATERIALIZED (
    SELECT *, (SELECT count(*) FROM points p WHERE {sql.CONTAINS}) AS n FROM areas r),
overall AS (
    SELECT count(*) AS size, sum(n) AS total, avg(n) AS mean, stddev_pop(n) AS sd FROM counted),
blocks AS (
    SELECT a.area_id, a.n, count(*) AS w, sum(b.n)::BIGINT AS s
    FROM counted a JOIN counted b ON {sql.INTERSECTS} GROUP BY ALL)
SELECT area_id, n, w AS block_size, s AS block_sum,
       CASE WHEN sd = 0 OR w = size THEN NULL
            WHEN s * size = w * total THEN 0
            ELSE (s - mean * w) / (sd * sqrt((w * size - w * w) / (size - 1))) END AS z
FROM blocks, overall
"""
