"""Point density: grid pyramids, kernel density estimation, quadtrees and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import Point, distance
from quadrat.functions.grid import grid_index
from quadrat.operators.cube import IndexRange
from quadrat.operators.ordering import top_k_per_group
from quadrat.workspace import materialise


def count_points_per_cell(points: DataFrame, step: float) -> DataFrame:
    """Return the point count ``n`` for each non-empty grid cell ``gx``, ``gy``."""
    grouped = points.groupBy(
        grid_index("x", step).alias("gx"), grid_index("y", step).alias("gy")
    )
    return grouped.agg(F.count("*").alias("n"))


def pyramid(counts: DataFrame, max_level: int) -> DataFrame:
    """Roll up counts from ``level`` 0 (the input) to ``max_level``, doubling cell size per level."""
    return (
        counts.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr(
            "level", "shiftright(gx, level) AS gx", "shiftright(gy, level) AS gy", "n"
        )
        .groupBy("level", "gx", "gy")
        .agg(F.sum("n").alias("n"))
    )


def compute_kernel_density(
    points: DataFrame,
    step: float,
    bandwidth: float,
    columns: IndexRange,
    rows: IndexRange,
) -> DataFrame:
    """Compute the quartic kernel density ``heat`` at the centre of each grid cell ``gx``, ``gy``.

    Each point contributes to the few centres within ``bandwidth``; cells with zero density are
    omitted. Map-side aggregation makes the shuffle scale with the grid size, not the point count.
    """
    nearby_points = points.select("x", "y")
    for axis, bounds in (("x", columns), ("y", rows)):
        low = bounds.first * step - bandwidth
        high = (bounds.last + 1) * step + bandwidth
        nearby_points = nearby_points.filter(F.col(axis).between(low, high))
    exploded = nearby_points
    for axis, bounds in (("x", columns), ("y", rows)):
        first_index = F.ceil((F.col(axis) - bandwidth) / step - 0.5)
        last_index = F.floor((F.col(axis) + bandwidth) / step - 0.5)
        indices = F.explode(
            F.sequence(first_index, F.greatest(first_index, last_index))
        )
        exploded = exploded.withColumn(f"g{axis}", indices).filter(
            bounds.holds_sql(f"g{axis}")
        )
    cell_centre = Point((F.col("gx") + 0.5) * step, (F.col("gy") + 0.5) * step)
    return (
        exploded.withColumn("ratio", distance(Point.of(), cell_centre) / bandwidth)
        .filter("ratio < 1")
        .groupBy("gx", "gy")
        .agg(F.expr("sum((1 - ratio * ratio) * (1 - ratio * ratio)) AS heat"))
    )


def build_quadtree(
    points: DataFrame, corner: Sequence[float], side: float, parts: int, max_depth: int
) -> DataFrame:
    """Build a quadtree over a square, splitting nodes with more than ``1 / parts`` of its points.

    ``corner`` is the lower-left corner. Returns ``depth``, ``ix``, ``iy`` and ``n`` for each
    non-empty leaf. Counts for all depths are computed in one pass rather than iteratively: a node
    is a leaf if its parent exceeds the limit and it is either within the limit or at ``max_depth``.
    """
    x, y = (F.col(axis) - origin for axis, origin in zip("xy", corner))
    in_bounds = points.select(x.alias("x"), y.alias("y")).filter(
        f"x >= 0 AND x < {side!r}D AND y >= 0 AND y < {side!r}D"
    )
    base_counts = materialise(count_points_per_cell(in_bounds, side / 2**max_depth))
    nodes = pyramid(base_counts, max_depth).selectExpr(
        f"{max_depth} - level AS depth",
        "gx AS ix",
        "gy AS iy",
        "n",
        "sum(n) OVER (PARTITION BY level, gx >> 1, gy >> 1) AS parent_n",
    )
    return (
        nodes.withColumn("total", base_counts.agg(F.sum("n")).scalar())
        .filter(f"depth = 0 OR parent_n * {parts} > total")
        .filter(f"depth = {max_depth} OR n * {parts} <= total")
        .select("depth", "ix", "iy", "n")
    )


def sample_per_cell(
    points: DataFrame, key: str, step: float, per_cell: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample at most ``per_cell`` points from each cell ``cx``, ``cy``.

    A cell's ``weight`` values sum to its original point count. Sampling depends only on ``key``
    and ``seed``, so it is deterministic regardless of row order.
    """
    cell_cols = ["cx", "cy"]
    indexed = points.select(key, grid_index("x", step), grid_index("y", step)).toDF(
        key, *cell_cols
    )
    sampled = top_k_per_group(
        indexed, cell_cols, per_cell, [F.xxhash64(F.lit(seed), key), key]
    )
    weight = F.expr(f"count(*) / least(count(*), {per_cell})")
    cell_weights = indexed.groupBy(*cell_cols).agg(weight.alias("weight"))
    return sampled.join(cell_weights, cell_cols).select(key, *cell_cols, "weight")
