"""Range and distance queries over the landmarks, run individually or in batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.parsing import parse_numbers
from quadrat.jobs import spatial_queries as jobs
from quadrat.jobs.batch import parse_jobs, run_jobs
from quadrat.jobs.maintenance import update_and_query_store
from quadrat.jobs.match_export import export_matches
from quadrat.jobs.spatial_queries import ResultTableOptions
from quadrat.operators.requests import SearchRequests
from quadrat.plans import plain_sql as sql
from quadrat.plans.layout import LANDMARK_STORE_UPSERT_SQL
from quadrat.plans.tables import Tables, table_path
from quadrat.sources.records import POINTS, read_materialized
from quadrat.sources.reports import read_count
from quadrat.sources.tile_store import TileStore
from quadrat.workspace import make_unique_path

# Standard query parameters: the rectangle, the search centre and radius, and the join radius.
SEARCH_RECTANGLE = "-93.63173,33.0183,-93.359203,33.219456"
SEARCH_CENTRE = "-88.331492,32.324142"
SEARCH_RADIUS = 1.0
JOIN_RADIUS = 0.1


def range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks in the search rectangle, boundary included, and write a count report."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "range-query")
    matches = jobs.run_range_query(
        spark, landmarks_path, SEARCH_RECTANGLE, output_path, keep=ResultTableOptions()
    )
    return matches.withColumnRenamed("point_id", "landmark_id")


RANGE_QUERY_SQL = f"""
WITH {sql.POINTS}
SELECT landmark_id, x, y FROM points
WHERE x BETWEEN -93.63173 AND -93.359203 AND y BETWEEN 33.0183 AND 33.219456
"""


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each postal area to the landmarks it contains and write a pair count report."""
    landmarks_path = table_path(data_dir, "landmarks")
    areas_path = table_path(data_dir, "postal_areas")
    output_path = make_unique_path(spark, "range-join")
    pairs = jobs.run_range_join(
        spark, landmarks_path, areas_path, output_path, keep=ResultTableOptions()
    )
    return pairs.toDF("area_id", "landmark_id")


RANGE_JOIN_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT area_id, landmark_id FROM areas r JOIN points p ON {sql.CONTAINS}
"""


def distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks within one degree of the search centre and write a count report."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "distance-query")
    circle = SEARCH_CENTRE, SEARCH_RADIUS
    matches = jobs.run_distance_query(
        spark, landmarks_path, *circle, output_path, keep=ResultTableOptions()
    )
    return matches.withColumnRenamed("point_id", "landmark_id")


def distance_query_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the landmarks by tile, then run the distance query using tile pruning."""
    store = TileStore(spark, make_unique_path(spark, "tiles")).build(
        Tables(spark, data_dir).landmarks()
    )
    matches = store.within_distance(parse_numbers(SEARCH_CENTRE, 2), SEARCH_RADIUS)
    return matches.selectExpr("point_id AS landmark_id", "x", "y", "distance")


DISTANCE_QUERY_SQL = f"""
WITH {sql.POINTS}
SELECT landmark_id, x, y, {sql.distance_to(-88.331492, 32.324142)} AS distance
FROM points p WHERE distance <= 1
"""


def distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site to the landmarks within ``JOIN_RADIUS`` and write a pair count report."""
    sites_path = table_path(data_dir, "sites")
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "distance-join")
    pairs = jobs.run_distance_join(
        spark,
        sites_path,
        landmarks_path,
        JOIN_RADIUS,
        output_path,
        keep=ResultTableOptions(),
    )
    return pairs.toDF("site_id", "landmark_id", "distance")


DISTANCE_JOIN_SQL = f"""
WITH {sql.POINTS}, {sql.CENTRES}
SELECT site_id, landmark_id, {sql.distance("c", "p")} AS distance
FROM centres c, points p WHERE distance <= 0.1
"""


def distance_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the landmarks by distance, including self-pairs, and write a pair count report."""
    landmarks_path = table_path(data_dir, "landmarks")
    output_path = make_unique_path(spark, "distance-self-join")
    pairs = jobs.run_distance_join(
        spark,
        landmarks_path,
        landmarks_path,
        JOIN_RADIUS,
        output_path,
        keep=ResultTableOptions(),
    )
    return pairs.drop("distance")


DISTANCE_SELF_JOIN_SQL = f"""
WITH {sql.POINTS}
SELECT a.landmark_id AS left_id, b.landmark_id AS right_id
FROM points a, points b WHERE {sql.distance("a", "b")} <= 0.1
"""


def spatial_query_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four query types through the CLI batch runner and read back their reports."""
    landmarks_path = table_path(data_dir, "landmarks")
    areas_path = table_path(data_dir, "postal_areas")
    cli_args = [
        *("rangequery", landmarks_path, SEARCH_RECTANGLE),
        *("rangejoinquery", landmarks_path, areas_path),
        *("distancequery", landmarks_path, SEARCH_CENTRE, str(SEARCH_RADIUS)),
        *("distancejoinquery", landmarks_path, landmarks_path, str(JOIN_RADIUS)),
    ]
    output_paths = run_jobs(
        spark, f"{make_unique_path(spark, 'query-batch')}/output", parse_jobs(cli_args)
    )
    reports = (
        read_count(spark, output_path).select(F.lit(index).alias("job_index"), "*")
        for index, output_path in enumerate(output_paths)
    )
    return reduce(DataFrame.unionByName, reports)


SPATIAL_QUERY_BATCH_SQL = f"""
SELECT 0 AS job_index, 'rangequery' AS query_name, count(*) AS n FROM ({RANGE_QUERY_SQL})
UNION ALL SELECT 1, 'rangejoinquery', count(*) FROM ({RANGE_JOIN_SQL})
UNION ALL SELECT 2, 'distancequery', count(*) FROM ({DISTANCE_QUERY_SQL})
UNION ALL SELECT 3, 'distancejoinquery', count(*) FROM ({DISTANCE_SELF_JOIN_SQL})
"""


def request_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each search request, flagging requests that cannot be parsed."""
    tables = Tables(spark, data_dir)
    landmarks = read_materialized(spark, tables.path("landmarks"), POINTS)
    return SearchRequests(tables.raw("search_requests")).answer(landmarks)


def request_batch_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a landmark tile store, merge the edits, and run the search requests against it."""
    tables = Tables(spark, data_dir)
    edits = tables.raw("landmark_edits")
    requests = tables.raw("search_requests")
    return update_and_query_store(
        make_unique_path(spark, "tiles"), tables.path("landmarks"), edits, requests
    )


REQUEST_RESULTS_SQL = f"""requests AS (
    SELECT request_id, list_filter(string_split(params, ' '), lambda piece: piece != '') AS pieces,
           CASE WHEN regexp_full_match(query_name, '[A-Za-z]+') THEN lower(query_name) END AS name
    FROM search_requests),
boxes AS ({sql.rectangles("requests", "pieces[1]")} AND name = 'rangequery' AND len(pieces) = 1),
circles AS (
    SELECT request_id, {sql.point("pieces[1]")}, {sql.number("pieces[2]")} AS d FROM requests
    WHERE name = 'distancequery' AND len(pieces) = 2 AND x IS NOT NULL AND d IS NOT NULL),
answers AS (
    SELECT request_id, (SELECT count(*) FROM points p WHERE {sql.CONTAINS}) AS n FROM boxes r
    UNION ALL
    SELECT request_id, (SELECT count(*) FROM points p WHERE {sql.distance("c", "p")} <= d)
    FROM circles c)
SELECT request_id,
       CASE WHEN n IS NOT NULL THEN 'ok'
            WHEN name IN ('rangequery', 'distancequery') THEN 'bad_params'
            ELSE 'unknown_name' END AS status,
       n
FROM requests LEFT JOIN answers USING (request_id)
"""

REQUEST_BATCH_COUNTS_SQL = f"WITH {sql.POINTS}, {REQUEST_RESULTS_SQL}"
REQUEST_BATCH_INDEXED_SQL = f"""
WITH edited AS MATERIALIZED ({LANDMARK_STORE_UPSERT_SQL}), points AS (FROM edited), {REQUEST_RESULTS_SQL}
"""


def join_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input tables and export range and distance join matches with raw geometry text."""
    input_paths = (
        table_path(data_dir, name) for name in ("landmarks", "postal_areas", "sites")
    )
    matches = export_matches(
        spark, *input_paths, JOIN_RADIUS, make_unique_path(spark, "matches")
    )
    return matches.selectExpr(
        "query_name",
        "left_id",
        "right_id AS landmark_id",
        "left_text",
        "right_text AS landmark_text",
    )


JOIN_MATCH_EXPORT_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}, {sql.CENTRES}
SELECT 'rangejoinquery' AS query_name, area_id AS left_id, landmark_id, rect_text AS left_text,
       point_text AS landmark_text
FROM areas r JOIN points p ON {sql.CONTAINS}
UNION ALL
SELECT 'distancejoinquery', site_id, landmark_id, c.point_text, p.point_text
FROM centres c, points p WHERE {sql.distance("c", "p")} <= 0.1
"""
