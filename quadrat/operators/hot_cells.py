"""Hot spot detection in a space-time cube using the Getis-Ord and local Moran statistics.

These functions read ``counts`` more than once, so pass a materialised or checkpointed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.statistics import getis_ord_score, getis_ord_z
from quadrat.operators.components import with_component
from quadrat.operators.cube import CELL_COLUMNS, Cube, compute_block_sums, with_moments
from quadrat.operators.ordering import top_k, top_k_per_group
from quadrat.workspace import materialise

TOP_CELLS = 50
HOT_Z_THRESHOLD = 1.96


def score_cells(
    counts: DataFrame, cube: Cube, by: Sequence[str] = (), empty_cells_too: bool = False
) -> DataFrame:
    """Compute each cell's ``n``, ``block_size``, ``block_sum``, ranking ``score`` and Gi* ``z``."""
    block_sums = compute_block_sums(counts, cube, by, empty_cells_too)
    stat_cols = [
        F.col(name) for name in ("block_sum", "block_size", "cells", "mean", "sd")
    ]
    return with_moments(block_sums, counts, cube, by).select(
        *block_sums.columns,
        getis_ord_score(*stat_cols).alias("score"),
        getis_ord_z(*stat_cols).alias("z"),
    )


def hottest_cells(
    counts: DataFrame, cube: Cube, k: int = TOP_CELLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cube's top ``k`` non-empty cells, with their ``rank``, ``n`` and ``score``."""
    scored = score_cells(counts, cube, by)
    sort_order = [F.desc("score"), *CELL_COLUMNS]
    ranked = (
        top_k_per_group(scored, by, k, sort_order)
        if by
        else top_k(scored, k, sort_order)
    )
    return ranked.select(*by, "rank", *CELL_COLUMNS, "n", "score")


def significant_cells(
    counts: DataFrame, cube: Cube, least_z: float = HOT_Z_THRESHOLD
) -> DataFrame:
    """Return the non-empty cells with a z-score of at least ``least_z``."""
    return score_cells(counts, cube).filter(F.col("z") >= least_z)


def merge_hot_cells(
    counts: DataFrame, cube: Cube, least_z: float = HOT_Z_THRESHOLD
) -> DataFrame:
    """Merge adjacent significant cells into regions using connected components.

    Returns each region's first cell, its number of ``cells``, total ``trips`` and ``peak_z``.
    """
    # Linear cell indices follow the sort order. Rows are padded by one index so that an
    # out-of-bounds neighbour offset cannot wrap around to another cell.
    y_stride = cube.z.length + 1
    x_stride = y_stride * (cube.y.length + 1)
    offsets = {
        x * x_stride + y * y_stride + z for x, y, z in product((-1, 0, 1), repeat=3)
    }
    forward_neighbours = ", ".join(
        f"cell_no + {offset}" for offset in sorted(offsets) if offset > 0
    )

    hot_cells = materialise(
        significant_cells(counts, cube, least_z).selectExpr(
            *CELL_COLUMNS,
            "n",
            "z",
            f"cx * {x_stride} + cy * {y_stride} + cz AS cell_no",
        )
    )
    edges = hot_cells.selectExpr(
        "cell_no AS origin", f"explode(array({forward_neighbours})) AS target"
    ).join(hot_cells.selectExpr("cell_no AS target"), "target")
    return (
        with_component(hot_cells, "cell_no", edges)
        .groupBy("component")
        .agg(
            *(F.min_by(index, "cell_no").alias(index) for index in CELL_COLUMNS),
            F.count("*").alias("cells"),
            F.sum("n").alias("trips"),
            F.max("z").alias("peak_z"),
        )
        .drop("component")
    )


def local_moran(counts: DataFrame, cube: Cube) -> DataFrame:
    """Compute every cell's ``neighbour_mean``, Anselin local Moran's I ``local_i`` and ``quadrant``.

    The quadrant's two letters indicate whether the cell and its neighbour mean, respectively, are
    above the cube's mean (H) or not (L): HH is a cluster, HL a high outlier and LH a low outlier.
    """
    neighbour_means = compute_block_sums(counts, cube, empty_cells_too=True).selectExpr(
        *CELL_COLUMNS,
        "n",
        "try_divide(block_sum - n, block_size - 1) AS neighbour_mean",
    )
    return with_moments(neighbour_means, counts, cube).selectExpr(
        *neighbour_means.columns,
        "try_divide((n - mean) * (neighbour_mean - mean), sd * sd) AS local_i",
        "concat(if(n > mean, 'H', 'L'), if(neighbour_mean > mean, 'H', 'L')) AS quadrant",
    )
