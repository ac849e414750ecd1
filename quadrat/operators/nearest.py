"""Nearest-neighbour joins with no distance limit. Ties are broken by lowest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.columns import with_columns_evaluated_once
from quadrat.functions.geometry import (
    Box,
    Point,
    distance,
    bounding_box_agg,
    max_box_distance,
    min_box_distance,
)
from quadrat.functions.grid import CURVE_BITS, grid_index, with_curve_key
from quadrat.operators.ordering import top_k_per_group
from quadrat.operators.regions import Regions, region_box
from quadrat.operators.shapes import distinct_locations
from quadrat.operators.skew import broadcast_or_salted_join, bounded_lookup_join
from quadrat.workspace import materialise

CURVE_SEGMENT_BITS = 11

# The approximate join falls back to exact search at locations with at least this many queries.
SHARED_BY = 25

# Diagonal offsets for the space-filling curve. A third and a fifth of a power of two shift its
# discontinuities at every scale, so nearby points separated on one curve are close on another.
CURVE_OFFSETS = (0.0, 64 / 3, 64 / 5)


def knn_join(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``point_id`` and ``distance`` of each query's ``k`` nearest points.

    A query's neighbours along the space-filling curve give an initial bound on its search radius.
    The bound tightens as the search descends the region tree, so a query far from all points
    scans only the nearest edge of the data.
    """
    return _search(queries, points, k).drop("query_x", "query_y")


def approximate_knn_join(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Approximate ``knn_join`` using only the neighbours along a few shifted space-filling curves.

    Distances are exact, and nearly all results are true nearest neighbours. A location falls back
    to exact search if the curves yield fewer than ``k`` candidates, or if so many queries share it
    that one miss would be repeated many times.
    """
    locations = materialise(distinct_locations(queries))
    candidates = materialise(
        _curve_neighbours(locations, points, 2 * k, CURVE_OFFSETS)
        .groupBy(F.col("query_id").alias("point_id"))
        .agg(
            F.expr(f"array_distinct(flatten(collect_list(slice(met, 1, {k})))) AS met")
        )
        .withColumn("met", F.slice(F.sort_array("met"), 1, k))
        .join(locations, "point_id")
    )
    can_approximate = (F.size("met") == k) & (F.col("copies") < SHARED_BY)
    neighbours = (
        candidates.filter(can_approximate)
        .selectExpr("x", "y", "posexplode(met) AS (place, point)")
        .selectExpr("x", "y", "place + 1 AS rank", "point.point_id", "point.distance")
    )
    if not candidates.filter(~can_approximate).isEmpty():
        exact_neighbours = _search(candidates.filter(~can_approximate), points, k)
        neighbours = neighbours.union(exact_neighbours.drop("query_id"))
    query_points = queries.selectExpr("point_id AS query_id", "x", "y")
    return bounded_lookup_join(
        query_points, neighbours, ["x", "y"], k * locations.count()
    ).drop("x", "y")


def nearest_other(points: DataFrame) -> DataFrame:
    """Return each ``point_id`` with its nearest other point's ``neighbour_id`` and ``distance``, if any."""
    non_self_rank = "CASE WHEN point_id != query_id THEN rank END"
    return (
        knn_join(points, points, 2)
        .groupBy("query_id")
        .agg(
            F.expr(f"min_by(point_id, {non_self_rank})"),
            F.expr(f"min_by(distance, {non_self_rank})"),
        )
        .toDF("point_id", "neighbour_id", "distance")
    )


def with_nearest(df: DataFrame, targets: DataFrame, cell_size: float) -> DataFrame:
    """Add the ``nearest_id`` and ``distance`` of the target nearest to each row, if there is one.

    Use this when rows far outnumber targets. The search runs once per occupied grid cell to find
    the few targets that could be nearest there. Each row then picks among those candidates
    map-side, without a shuffle. ``cell_size`` should be about the spacing of the targets.
    """
    cell_keys = ["_cell_x", "_cell_y"]
    indexed = df.withColumns(
        {f"_cell_{axis}": grid_index(axis, cell_size) for axis in "xy"}
    )
    cell_bounds = indexed.groupBy(*cell_keys).agg(
        *bounding_box_agg(Point.of().box).named()
    )
    queries = materialise(cell_bounds).selectExpr("*", "double('Infinity') AS bound")
    candidates = _search_region_tree(
        queries,
        cell_keys,
        Box.of(),
        Regions.build(_limit_points_per_location(targets, 1)),
        1,
    )
    candidates_by_cell = (
        _prune_by_distance_bound(
            candidates, cell_keys, Box.of(), Point.of().box, "true"
        )
        .groupBy(*cell_keys)
        .agg(F.expr("sort_array(collect_list(struct(point_id, x, y))) AS by_id"))
        .selectExpr(
            *cell_keys, "by_id.point_id AS _ids", "by_id.x AS _xs", "by_id.y AS _ys"
        )
    )
    distances_sql = (
        "zip_with(_xs, _ys, (_x, _y) -> sqrt(pow(x - _x, 2) + pow(y - _y, 2)))"
    )
    return (
        broadcast_or_salted_join(
            indexed, materialise(candidates_by_cell), cell_keys, "left"
        )
        .selectExpr(*df.columns, "_ids", f"{distances_sql} AS _lengths")
        .selectExpr(
            *df.columns,
            "element_at(_ids, int(array_position(_lengths, array_min(_lengths)))) AS nearest_id",
            "array_min(_lengths) AS distance",
        )
    )


def predict_knn_labels(points: DataFrame, label_column: str, k: int) -> DataFrame:
    """Predict each null in ``label_column`` by a vote of the ``k`` nearest labelled points.

    Returns ``point_id``, ``predicted`` and ``votes``. Ties go to the label of the nearer neighbour.
    """
    labelled = points.filter(F.col(label_column).isNotNull())
    unlabelled = points.filter(F.col(label_column).isNull())
    neighbours = materialise(knn_join(unlabelled, labelled, k).drop("distance"))
    labels = labelled.select("point_id", F.col(label_column).alias("predicted"))
    vote_counts = (
        broadcast_or_salted_join(neighbours, labels, ["point_id"])
        .groupBy("query_id", "predicted")
        .agg(F.expr("int(count(*)) AS votes"), F.expr("min(rank) AS first_voter"))
    )
    predictions = top_k_per_group(
        vote_counts, ["query_id"], 1, [F.desc("votes"), "first_voter"]
    )
    return (
        unlabelled.selectExpr("point_id AS query_id")
        .join(predictions, "query_id", "left")
        .selectExpr("query_id AS point_id", "predicted", "coalesce(votes, 0) AS votes")
    )


def _limit_points_per_location(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per location, since the rest can never be among the ``k`` nearest."""
    return top_k_per_group(
        points.select("point_id", "x", "y"), ["x", "y"], k, ["point_id"]
    )


def _search(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    regions = Regions.build(_limit_points_per_location(points, k))
    query_point = Point.of("query_x", "query_y")
    bounded_queries = _curve_neighbours(
        queries, regions.points, k, CURVE_OFFSETS[:1]
    ).selectExpr(
        "* EXCEPT (met)",
        f"coalesce(get(met, {k - 1}).distance, double('Infinity')) AS bound",
    )
    candidates = (
        _search_region_tree(
            materialise(bounded_queries), ["query_id"], query_point.box, regions, k
        )
        .withColumn("distance", distance(query_point, Point.of()))
        .filter("distance <= bound")
    )
    ranked = top_k_per_group(candidates, ["query_id"], k, ["distance", "point_id"])
    return ranked.select(
        "query_id", "query_x", "query_y", "rank", "point_id", "distance"
    )


def _search_region_tree(
    queries: DataFrame, keys: list[str], query_box: Box, regions: Regions, k: int
) -> DataFrame:
    """Join each query to the points in regions that could contain one of its ``k`` nearest."""
    candidates = regions.start(queries, *keys)
    for level in regions.levels:
        candidates = regions.step_down(candidates, level)
        candidates = _prune_by_distance_bound(
            candidates, keys, query_box, region_box(), suffices=f"region_n >= {k}"
        )
    return regions.step_to_points(candidates)


def _prune_by_distance_bound(
    candidates: DataFrame, keys: list[str], query_box: Box, box: Box, suffices: str
) -> DataFrame:
    """Tighten each query's ``bound`` and drop the candidate boxes beyond it.

    The bound is capped at the smallest maximum distance to a box that satisfies ``suffices``.
    """
    within_bound = min_box_distance(query_box, box) <= F.col("bound")
    max_distance = F.when(F.expr(suffices), max_box_distance(query_box, box))
    new_bound = F.least("bound", F.min(max_distance).over(Window.partitionBy(*keys)))
    return (
        candidates.filter(within_bound)
        .withColumn("bound", new_bound)
        .filter(within_bound)
    )


def _curve_neighbours(
    queries: DataFrame, points: DataFrame, k: int, offsets: Sequence[float]
) -> DataFrame:
    """Return a row per query and curve, with the ``k`` points on each side in ``met``, nearest first.

    The sorted rows are split into fixed-length segments to bound the group size. A query at a
    segment boundary gets neighbours from one side only.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}")
    combined = points.selectExpr(
        "point_id AS id", "x", "y", "true AS is_point"
    ).unionByName(queries.selectExpr("point_id AS id", "x", "y", "false AS is_point"))
    replicated = combined.select(
        "*", F.posexplode(F.lit(list(offsets))).alias("curve", "offset")
    )
    sort_key = F.expr(f"shiftleft(bigint(curve), {2 * CURVE_BITS}) + curve_key")
    segments = (
        with_curve_key(replicated, "x + offset", "y + offset")
        .orderBy(sort_key, "x", "y", "id", "is_point")
        .selectExpr("*", "monotonically_increasing_id() AS slot")
        .groupBy(F.shiftright("slot", CURVE_SEGMENT_BITS))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, id, x, y)) FILTER (WHERE is_point))"
            ),
            F.expr(
                "sort_array(collect_list(struct(slot, id, x, y)) FILTER (WHERE NOT is_point))"
            ),
        )
        .toDF("stretch", "points", "queries")
    )
    exploded_queries = segments.selectExpr(
        "points", "posexplode(queries) AS (queries_before, query)"
    )
    points_before = f"int(query.slot & {2**CURVE_SEGMENT_BITS - 1}) - queries_before"
    neighbours = F.expr(
        f"slice(points, greatest({points_before} - {k}, 0) + 1, {2 * k})"
    )
    neighbour_distances = F.transform(
        "around",
        lambda point: F.struct(
            distance(Point.of(), Point(point.x, point.y)).alias("distance"),
            point.id.alias("point_id"),
        ),
    )
    return (
        with_columns_evaluated_once(exploded_queries, around=neighbours)
        .select("query.*", "around")
        .select("id", "x", "y", F.sort_array(neighbour_distances))
        .toDF("query_id", "query_x", "query_y", "met")
    )
