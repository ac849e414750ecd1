"""Proximity analyses: nearest neighbours, counts within a radius and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.columns import is_finite_sql
from quadrat.operators import globe, joins, nearest, proximity
from quadrat.operators.encounters import count_space_time_neighbours
from quadrat.plans import plain_sql as sql
from quadrat.plans.tables import Tables
from quadrat.workspace import create_small_df

NUM_NEIGHBOURS = 5
NEIGHBOUR_RADIUS = 0.1
MIN_CORE_POINTS = 10
STAND_SPACING = 0.005
WALKING_RADII = {"n_near": 0.001, "n_mid": 0.005, "n_far": 0.01}
PROFILE_RADII = tuple(step / 100 for step in range(1, 11))


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest landmarks for each site."""
    tables = Tables(spark, data_dir)
    neighbours = nearest.knn_join(tables.sites(), tables.landmarks(), NUM_NEIGHBOURS)
    return neighbours.toDF("site_id", "rank", "landmark_id", "distance")


KNN_JOIN_SQL = f"""
WITH {sql.POINTS}, {sql.CENTRES},
pairs AS (
    SELECT site_id, landmark_id, {sql.distance("c", "p")} AS distance FROM centres c, points p)
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY distance, landmark_id)::INT AS rank,
       landmark_id, distance
FROM pairs QUALIFY rank <= 5
"""


def landmark_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each landmark's nearest other landmark, to identify isolated points and duplicates."""
    neighbours = nearest.nearest_other(Tables(spark, data_dir).landmarks())
    return neighbours.withColumnRenamed("point_id", "landmark_id")


LANDMARK_NEAREST_NEIGHBOUR_SQL = f"""
WITH {sql.POINTS}
SELECT a.landmark_id, b.landmark_id AS neighbour_id, {sql.distance("a", "b")} AS distance
FROM points a LEFT JOIN points b ON a.landmark_id != b.landmark_id
QUALIFY row_number() OVER (PARTITION BY a.landmark_id ORDER BY distance, neighbour_id) = 1
"""


def landmark_kind_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``kind`` values by a plurality vote of the five nearest labelled landmarks."""
    predictions = nearest.predict_knn_labels(
        Tables(spark, data_dir).landmarks(), "kind", NUM_NEIGHBOURS
    )
    return predictions.toDF("landmark_id", "predicted_kind", "votes")


LANDMARK_KIND_VOTE_SQL = f"""
WITH {sql.POINTS},
voters AS (
    SELECT a.landmark_id, b.kind, row_number() OVER (
        PARTITION BY a.landmark_id ORDER BY {sql.distance("a", "b")}, b.landmark_id) AS rank
    FROM points a LEFT JOIN points b ON b.kind IS NOT NULL
    WHERE a.kind IS NULL QUALIFY rank <= 5)
SELECT landmark_id, kind AS predicted_kind, count(kind)::INT AS votes
FROM voters GROUP BY landmark_id, kind
QUALIFY row_number() OVER (PARTITION BY landmark_id ORDER BY votes DESC, min(rank)) = 1
"""


def nearest_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every pickup to the nearest taxi stand."""
    tables = Tables(spark, data_dir)
    pickups = tables.pickups(timed=False).select("trip_id", "x", "y")
    assigned = nearest.with_nearest(pickups, tables.stands(), STAND_SPACING)
    return assigned.selectExpr("trip_id", "nearest_id AS stand_id", "distance")


NEAREST_STAND_SQL = f"""
WITH {sql.TRIPS}, {sql.STANDS}
SELECT trip_id, stand_id, {sql.distance("p", "s")} AS distance
FROM located p LEFT JOIN stands s ON true
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance, stand_id) = 1
"""


def stand_catchment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups within three walking distances of each taxi stand."""
    tables = Tables(spark, data_dir)
    counts = joins.count_within_radii(
        tables.stands(), tables.pickups(timed=False), WALKING_RADII
    )
    return counts.withColumnRenamed("point_id", "stand_id")


STAND_CATCHMENT_RINGS_SQL = f"""
WITH {sql.TRIPS}, {sql.STANDS},
pairs AS (SELECT stand_id, {sql.distance("p", "s")} AS d FROM stands s LEFT JOIN located p ON true)
SELECT stand_id, count(*) FILTER (d <= 0.001) AS n_near, count(*) FILTER (d <= 0.005) AS n_mid,
       count(*) FILTER (d <= 0.01) AS n_far
FROM pairs GROUP BY stand_id
"""


def site_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean distance of landmarks within each site's own radius."""
    tables = Tables(spark, data_dir)
    sites = tables.sites().filter(is_finite_sql("radius"))
    return joins.summarize_within_radius(sites, tables.landmarks()).withColumnRenamed(
        "point_id", "site_id"
    )


SITE_RADIUS_COUNTS_SQL = f"""
WITH {sql.POINTS}, {sql.CENTRES}
SELECT site_id, count(landmark_id) AS n, avg({sql.distance("c", "p")}) AS mean_distance
FROM centres c LEFT JOIN points p ON {sql.distance("c", "p")} <= radius
WHERE isfinite(radius) GROUP BY site_id
"""


def space_time_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other pickups within 0.001 degrees and five minutes of each pickup."""
    return count_space_time_neighbours(
        Tables(spark, data_dir).pickups(), "trip_id", radius=0.001, seconds=300
    )


SPACE_TIME_NEIGHBOURS_SQL = f"""
WITH {sql.TRIPS}
SELECT a.trip_id, count(*) FILTER ({sql.distance("a", "b")} <= 0.001) - 1 AS neighbours
FROM pickups a JOIN pickups b
  ON b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts + INTERVAL 300 SECOND
GROUP BY a.trip_id
"""


def pair_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landmark pairs within ten increasing radii, as the basis for Ripley's K."""
    landmarks = Tables(spark, data_dir).landmarks()
    num_points = landmarks.count()
    counts_with_self_pairs = joins.count_pairs_within_radii(landmarks, PROFILE_RADII)
    rows = [
        (
            step,
            radius,
            num_pairs - num_points,
            (num_pairs - num_points) / num_points if num_points else None,
        )
        for step, (radius, num_pairs) in enumerate(
            zip(PROFILE_RADII, counts_with_self_pairs), start=1
        )
    ]
    return create_small_df(
        spark, rows, "step int, radius double, pairs long, mean_neighbours double"
    )


PAIR_DISTANCE_PROFILE_SQL = f"""
WITH {sql.POINTS},
near AS MATERIALIZED (
    SELECT {sql.distance("a", "b")} AS d FROM points a, points b
    WHERE a.landmark_id != b.landmark_id AND d <= 0.1),
counted AS (
    SELECT step::INT AS step, step / 100 AS radius,
           (SELECT count(*) FROM near WHERE d <= step / 100) AS pairs
    FROM range(1, 11) steps(step))
SELECT *, pairs / (SELECT nullif(count(*), 0) FROM points) AS mean_neighbours FROM counted
"""


def kind_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of kinds, count landmarks of the first kind with a neighbour of the second."""
    colocation = proximity.compute_colocation(
        Tables(spark, data_dir).landmarks(), "kind", NEIGHBOUR_RADIUS
    )
    return colocation.toDF("kind", "near_kind", "n", "share")


KIND_COLOCATION_SQL = f"""
WITH {sql.POINTS}
SELECT a.kind, b.kind AS near_kind, count(DISTINCT a.landmark_id) AS n,
       n / (SELECT count(*) FROM points p WHERE p.kind = a.kind) AS share
FROM points a, points b
WHERE a.kind IS NOT NULL AND b.kind IS NOT NULL AND a.landmark_id != b.landmark_id
  AND {sql.distance("a", "b")} <= 0.1
GROUP BY a.kind, b.kind
"""


def landmark_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landmarks by density (DBSCAN) and label unclustered points as noise."""
    clusters = proximity.find_density_clusters(
        Tables(spark, data_dir).landmarks(), NEIGHBOUR_RADIUS, MIN_CORE_POINTS
    )
    return clusters.withColumnRenamed("point_id", "landmark_id")


LANDMARK_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.POINTS},
near AS MATERIALIZED (
    SELECT a.landmark_id AS node, b.landmark_id AS other
    FROM points a, points b WHERE {sql.distance("a", "b")} <= 0.1),
cores AS (SELECT node FROM near GROUP BY node HAVING count(*) >= 10),
links AS MATERIALIZED (FROM near WHERE node IN (FROM cores) AND other IN (FROM cores)),
{sql.COMPONENTS}
SELECT near.node AS landmark_id,
       CASE WHEN count(*) >= 10 THEN 'core'
            WHEN count(component) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(component) AS cluster_id
FROM near LEFT JOIN components ON components.node = near.other GROUP BY near.node
"""


def great_circle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site to all landmarks within a great-circle distance of 5 km."""
    tables = Tables(spark, data_dir)
    pairs = globe.great_circle_join(tables.sites(), tables.landmarks(), metres=5000)
    return pairs.toDF("site_id", "landmark_id", "metres")


GREAT_CIRCLE_JOIN_SQL = f"""
WITH {sql.POINTS}, {sql.CENTRES}
SELECT site_id, landmark_id,
       2 * 6371008.8 * asin(sqrt(least(1, greatest(0, pow(sin(radians(p.y - c.y) / 2), 2)
           + cos(radians(c.y)) * cos(radians(p.y)) * pow(sin(radians(p.x - c.x) / 2), 2)))))
           AS metres
FROM centres c, points p
WHERE abs(c.x) <= 180 AND abs(c.y) <= 90 AND abs(p.x) <= 180 AND abs(p.y) <= 90 AND metres <= 5000
"""
