"""Getis-Ord hot spot analysis of irregular rectangles, treating intersecting ones as neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.functions.statistics import getis_ord_z
from quadrat.operators.dominance import sum_intersecting_weights
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.shapes import distinct_boxes
from quadrat.operators.skew import bounded_lookup_join
from quadrat.workspace import materialise


def score_areas(areas: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each area's point count ``n``, neighbourhood ``block_size``, ``block_sum`` and Gi* ``z``.

    An area is its own neighbour. Identical rectangles are deduplicated and weighted by their
    count, and neighbourhood totals come from prefix sums, without generating neighbour pairs.
    """
    distinct_areas = materialise(distinct_boxes(areas))
    join = SpatialJoin.in_rectangles(distinct_areas, points)
    area_counts = materialise(
        distinct_areas.join(join.counts(), "shape_id", "left").fillna(0, ["n"])
    )

    weighted = area_counts.selectExpr(
        "shape_id", *BOX_COLUMNS, "copies AS block_size", "copies * n AS block_sum"
    )
    block_sums = sum_intersecting_weights(
        weighted, "shape_id", ["block_size", "block_sum"]
    )
    scored = _with_z_score(area_counts.join(block_sums, "shape_id"), area_counts).drop(
        "shape_id", "copies"
    )
    all_areas = bounded_lookup_join(
        areas.select("shape_id", *BOX_COLUMNS), scored, BOX_COLUMNS, join.grid.box_count
    )
    return all_areas.select("shape_id", "n", "block_size", "block_sum", "z")


def _with_z_score(block_sums: DataFrame, area_counts: DataFrame) -> DataFrame:
    """Add the Gi* z-score ``z``.

    Exact integer arithmetic detects zero variance and block sums equal to their expected value.
    """
    sums = area_counts.agg(
        F.expr("sum(copies) AS areas"),
        F.expr("sum(CAST(n AS DECIMAL(38)) * copies) AS total"),
        F.expr("sum(CAST(n AS DECIMAL(38)) * n * copies) AS sum_squares"),
        F.expr("min(n) < max(n) AS varies"),
    )
    global_stats = sums.selectExpr("*", "double(total) / areas AS mean").selectExpr(
        "struct(areas, total, mean, "
        "if(varies, sqrt(greatest(double(sum_squares) / areas - mean * mean, 0)), 0) AS sd)"
    )
    z = getis_ord_z(
        *map(F.col, ("block_sum", "block_size", "_all.areas", "_all.mean", "_all.sd"))
    )
    equals_expected = F.expr(
        "CAST(block_sum AS DECIMAL(38)) * _all.areas = block_size * _all.total"
    )
    return (
        block_sums.withColumn("_all", global_stats.scalar())
        .withColumn("z", F.when(equals_expected & z.isNotNull(), 0.0).otherwise(z))
        .drop("_all")
    )
