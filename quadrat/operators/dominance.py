"""2D dominance sums (over all points to the lower left) and sums over intersecting boxes.

The cost is O(n log n) for any distribution of n rows, and each window partition holds O(sqrt(n))
rows. No joins are used, so heavily overlapping boxes cost no more than disjoint ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.operators.ordering import Order, number_rows


def sum_intersecting_weights(
    boxes: DataFrame, key: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each box's unique ``key``, sum ``weight_cols`` over intersecting boxes, itself included.

    On one axis, a box intersects those that start at or before its end, minus those that end
    before its start. Inclusion-exclusion over both axes gives four signed dominance sums, one per
    corner. The four terms are sorted in opposite orders on the two axes, so no term's rows
    contribute to another's sum.
    """
    corners = boxes
    for flag in ("asks", "apart_x", "apart_y"):
        corners = corners.withColumn(flag, F.explode(F.lit([False, True])))
    sign = F.expr("if(asks, 0, if(apart_x = apart_y, 1, -1))")
    corners = corners.withColumns({name: sign * F.col(name) for name in weight_cols})

    def build_sort_order(axis: str, direction: int) -> Order:
        is_end = F.col("asks") != F.col(f"apart_{axis}")
        edge = F.when(is_end, F.col(f"max_{axis}")).otherwise(F.col(f"min_{axis}"))
        return [
            direction * F.expr("2 * int(apart_x) + int(apart_y)"),
            edge,
            is_end,
            key,
        ]

    partial_sums = compute_partial_sums(
        corners, key, weight_cols, build_sort_order("x", 1), build_sort_order("y", -1)
    )
    return partial_sums.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def compute_partial_sums(
    df: DataFrame, key: str, weight_cols: Sequence[str], x_order: Order, y_order: Order
) -> DataFrame:
    """For each query row, return partial sums of the weights that precede it in both orders.

    Query rows are flagged by ``asks`` and must have zero weight. Each order is partitioned into
    slabs of equal row count. A preceding row is in the query's x slab, otherwise in its y slab,
    otherwise in a fully dominated cell of the grid formed by the slabs.
    """
    x_ranked, row_count = number_rows(df, x_order)
    xy_ranked = number_rows(
        x_ranked.withColumnRenamed("position", "x_rank"), y_order
    ).rows
    slab_bits = row_count.bit_length() // 2 + 2
    slab_size = 2**slab_bits
    passthrough_cols = [key, "asks", *weight_cols]
    ranked = xy_ranked.selectExpr(
        *passthrough_cols,
        "x_rank",
        "position AS y_rank",
        f"x_rank DIV {slab_size} AS x_slab",
        f"position DIV {slab_size} AS y_slab",
    )
    x_slab_entries = ranked.selectExpr(
        *passthrough_cols,
        "x_slab AS slab",
        f"{slab_size} + x_rank % {slab_size} AS place",
        "y_rank AS turn",
    )
    y_slab_entries = ranked.selectExpr(
        *passthrough_cols,
        "~y_slab AS slab",
        f"y_rank % {slab_size} AS place",
        "x_slab + int(NOT asks) AS turn",
    )
    prefix_entries = _slab_prefix_sums(
        ranked, weight_cols, row_count // slab_size + 1
    ).selectExpr(
        "false AS asks",
        *weight_cols,
        "slab",
        "0L AS place",
        f"(y_slab + 1) * {slab_size} AS turn",
    )
    entries = x_slab_entries.union(y_slab_entries).unionByName(
        prefix_entries, allowMissingColumns=True
    )
    return _sweep_partial_sums(entries, weight_cols, slab_bits).select(
        key, *weight_cols
    )


def _slab_prefix_sums(
    ranked: DataFrame, weight_cols: Sequence[str], num_slabs: int
) -> DataFrame:
    """For each ``y_slab``, compute the exclusive prefix sum of weights at each x ``slab``."""
    weight_sums = (F.sum(name).alias(name) for name in weight_cols)
    cell_totals = (
        ranked.filter("NOT asks").groupBy("y_slab", "x_slab").agg(*weight_sums)
    )
    slab_window = Window.partitionBy("y_slab").orderBy("x_slab")
    prefix_sums = cell_totals.withColumns(
        {name: F.sum(name).over(slab_window) for name in weight_cols}
    )
    slab_ranges = prefix_sums.withColumn(
        "until", F.lead("x_slab", default=num_slabs).over(slab_window)
    )
    return slab_ranges.withColumn(
        "slab", F.expr("explode(sequence(x_slab + 1, until))")
    )


def _sweep_partial_sums(
    entries: DataFrame, weight_cols: Sequence[str], max_bit: int
) -> DataFrame:
    """Per ``slab``, compute partial sums of weights with a lower ``place`` and no later ``turn``.

    The lower of two ``place`` values has a 0 at the most significant bit where they differ. Weight
    rows are therefore emitted for each 0 bit and query rows for each 1 bit, then partitioned by
    bit position and the prefix of higher bits.
    """
    exploded = (
        entries.repartition("slab")
        .withColumn("bit", F.explode(F.lit(list(range(max_bit + 1)))))
        .filter("asks = (bit_get(place, bit) = 1)")
        .withColumn("above", F.expr("place >> (bit + 1)"))
    )
    sweep_window = Window.partitionBy("slab", "bit", "above").orderBy("turn", "asks")
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return exploded.withColumns(
        {name: F.sum(name).over(running_window) for name in weight_cols}
    ).filter("asks")
