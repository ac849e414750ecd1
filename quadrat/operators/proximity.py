"""Proximity between groups of points: density-based clustering and label co-location.

Both only test whether a nearby pair exists, so they need not enumerate every pair in dense data.
The plane is split into patches: grid cells whose points are all within the radius of each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import (
    Box,
    Point,
    distance,
    bounding_box_agg,
    min_box_distance,
    reach,
)
from quadrat.operators.components import with_component
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.shapes import Circles, Rectangles, distinct_locations
from quadrat.operators.skew import broadcast_or_salted_join, bounded_lookup_join
from quadrat.workspace import as_table, materialise

PATCH_COLUMNS = ("patch_x", "patch_y")


def find_density_clusters(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996), returning ``point_id``, ``role`` and ``cluster_id``.

    A core point has at least ``min_points`` within ``radius``, including itself. A cluster's id is
    its lowest core point id, and a border point takes the lowest cluster id within range.

    Connected components are computed on a graph with one node per patch rather than per point.
    """
    points = points.select("point_id", "x", "y")
    locations = materialise(distinct_locations(points).drop("copies"))
    join = SpatialJoin.within(locations, points, radius)
    max_lookup_rows = join.grid.box_count
    neighbour_counts = materialise(
        locations.join(join.counts().toDF("point_id", "near"), "point_id")
    )

    cores_with_patch = _with_patch(
        neighbour_counts.filter(f"near >= {min_points}"), radius
    )
    patches = cores_with_patch.groupBy(*PATCH_COLUMNS).agg(
        F.min("point_id").alias("patch")
    )
    cores = materialise(
        bounded_lookup_join(
            cores_with_patch, patches, PATCH_COLUMNS, max_lookup_rows
        ).drop("near", *PATCH_COLUMNS)
    )
    other_cores = cores.withColumnRenamed("patch", "other_patch")
    edges = find_nearby_groups(cores, ["patch"], other_cores, "other_patch", radius)
    clusters = with_component(
        cores.filter("patch = point_id").select("patch"), "patch", edges
    )
    clustered_cores = materialise(
        bounded_lookup_join(cores, clusters, ["patch"], max_lookup_rows)
    )

    border_points = (
        SpatialJoin(
            Circles.around(neighbour_counts.filter(f"near < {min_points}"), radius),
            clustered_cores,
        )
        .pairs()
        .groupBy("centre_x", "centre_y")
        .agg(F.min("component").alias("cluster_id"))
        .selectExpr("centre_x AS x", "centre_y AS y", "false AS is_core", "cluster_id")
    )
    core_points = clustered_cores.selectExpr(
        "x", "y", "true AS is_core", "component AS cluster_id"
    )
    return bounded_lookup_join(
        points, core_points.union(border_points), ["x", "y"], max_lookup_rows, "left"
    ).selectExpr(
        "point_id",
        "CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role",
        "cluster_id",
    )


def compute_colocation(
    points: DataFrame, label_column: str, radius: float
) -> DataFrame:
    """Per label pair, count points of the first with another point of the second within ``radius``.

    Returns ``label``, ``near_label``, the count ``n``, and its ``share`` of the first label's points.
    """
    locations = materialise(
        points.filter(F.col(label_column).isNotNull())
        .groupBy("x", "y", F.col(label_column).alias("label"))
        .agg(
            F.min("point_id").alias("first_id"),
            F.max("point_id").alias("last_id"),
            F.count("*").alias("copies"),
        )
    )
    # Use each location's lowest id on the left and its highest on the right, so it matches itself
    # only if it has at least two points.
    left = locations.selectExpr("first_id AS point_id", "x", "y", "label", "copies")
    right = locations.selectExpr("last_id AS point_id", "x", "y", "label AS near_label")
    totals = locations.groupBy("label").agg(F.sum("copies").alias("total"))
    return (
        find_nearby_groups(
            left, ["point_id", "label", "copies"], right, "near_label", radius
        )
        .groupBy("label", "near_label")
        .agg(F.sum("copies").alias("n"))
        .join(totals, "label")
        .selectExpr("label", "near_label", "n", "n / total AS share")
    )


def find_nearby_groups(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_key: str,
    radius: float,
) -> DataFrame:
    """Return the distinct pairs of ``left`` and ``right`` groups with points within ``radius``.

    Rows with the same ``point_id`` do not match each other.
    """
    pair_keys = [*left_keys, right_key]
    pairs, dense_points = SpatialJoin(
        Circles.around(right, radius, right_key), left
    ).split_off_crowds()
    group_pairs = pairs.filter("point_id != shape_id").select(*pair_keys)
    if dense_points is not None:
        group_pairs = group_pairs.union(
            _link_dense_groups(materialise(dense_points), right, pair_keys, radius)
        )
    return group_pairs.distinct()


def _link_dense_groups(
    dense_points: DataFrame, right: DataFrame, pair_keys: list[str], radius: float
) -> DataFrame:
    """Find nearby group pairs for points in dense cells, bucketing ``right`` by group and patch.

    Two representative points per bucket are tested first. The rest are scanned only for group pairs
    that remain unmatched although the bucket's bounding box is in range, so the result is exact.
    """
    bucket_keys = [pair_keys[-1], *PATCH_COLUMNS]
    members = _with_patch(right, radius)

    def is_neighbour(prefix: str) -> Column:
        within_radius = (
            distance(Point.of(), Point.of(f"{prefix}_x", f"{prefix}_y")) <= radius
        )
        return within_radius & F.expr(f"point_id != {prefix}_point_id")

    representatives = (
        F.expr(f"{agg_name}_by({column}, xxhash64(point_id)) AS {prefix}_{column}")
        for agg_name, prefix in (("min", "first"), ("max", "second"))
        for column in ("point_id", "x", "y")
    )
    buckets = materialise(
        members.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("size"),
            *bounding_box_agg(Point.of().box).named("heap_"),
            *representatives,
        )
        .select(
            "*",
            F.expr("first_point_id AS shape_id"),
            *reach(Box.of("heap_"), radius).named(),
        )
    )
    box_in_range = min_box_distance(Point.of().box, Box.of("heap_")) <= radius
    candidates = (
        SpatialJoin(Rectangles(buckets), dense_points).pairs().filter(box_in_range)
    )
    match_status = as_table(
        candidates.groupBy(*pair_keys).agg(
            F.bool_or(is_neighbour("first") | is_neighbour("second")).alias("linked")
        )
    )
    unresolved = broadcast_or_salted_join(
        candidates.filter("size > 2"), match_status.filter("NOT linked"), pair_keys
    )
    other_points = members.selectExpr(
        *bucket_keys, "point_id AS other_point_id", "x AS other_x", "y AS other_y"
    )
    fallback_matches = broadcast_or_salted_join(
        unresolved, other_points, bucket_keys
    ).filter(is_neighbour("other"))
    return (
        match_status.filter("linked")
        .select(*pair_keys)
        .union(fallback_matches.select(*pair_keys))
    )


def _with_patch(points: DataFrame, radius: float) -> DataFrame:
    """Add the lower-left corner of each point's patch. A power-of-two size avoids rounding error."""
    if radius <= 0:
        raise ValueError(f"The radius must be positive, not {radius}")
    size = 2.0 ** math.floor(math.log2(radius / 1.42))
    corner_exprs = (
        f"{axis} - {axis} % {size!r}D - if({axis} % {size!r}D < 0, {size!r}D, 0) AS patch_{axis}"
        for axis in "xy"
    )
    return points.selectExpr("*", *corner_exprs)
