"""Statistical significance tests for hot spots and trends.

These functions scan ``counts`` more than once, so pass a materialised or checkpointed table.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.statistics import normal_tail
from quadrat.operators.cube import (
    CELL_COLUMNS,
    Cube,
    compute_block_sums,
    build_time_series,
)
from quadrat.operators.hot_cells import HOT_Z_THRESHOLD, score_cells
from quadrat.operators.ordering import number_rows
from quadrat.operators.skew import bounded_lookup_join
from quadrat.workspace import materialise

NEIGHBOURS = 26

# Cells drawn with replacement per trial; the first NEIGHBOURS distinct ones are kept.
DRAWS_PER_TRIAL = 64


def control_false_discoveries(
    counts: DataFrame, cube: Cube, fdr: float = 0.05
) -> DataFrame:
    """Return every cell with ``n``, ``z`` and ``is_hot``, using the Benjamini-Hochberg procedure.

    Only cells that are significant before correction can pass, so only those are ranked.
    """
    scored = materialise(
        score_cells(counts, cube, empty_cells_too=True).select(*CELL_COLUMNS, "n", "z")
    )
    candidates = scored.filter(F.col("z") >= NormalDist().inv_cdf(1 - fdr) - 1e-6)
    ranked = number_rows(candidates, [F.desc("z"), *CELL_COLUMNS]).rows
    significant = ranked.filter(
        normal_tail(F.col("z")) <= fdr * F.col("position") / cube.size
    )
    z_threshold = significant.agg(F.min("z")).scalar()
    return scored.withColumn(
        "is_hot", F.coalesce(F.col("z") >= z_threshold, F.lit(False))
    )


def permutation_test(
    counts: DataFrame, cube: Cube, trials: int = 9999, seed: int = 0
) -> DataFrame:
    """Return each non-empty cell with the upper-tail ``p_value`` of its neighbours' event count.

    Each trial samples neighbours from the whole cube without replacement. All cells share the
    trials, so the cost scales with cells + trials rather than cells * trials. A trial may sample
    the cell under test, which shifts a p-value by at most 26 divided by the cube size.
    """
    blocks = materialise(
        compute_block_sums(counts, cube).selectExpr("*", "block_sum - n AS around")
    )
    join_keys = ["block_size", "around"]
    observed = blocks.selectExpr(*join_keys, "0 AS trials")
    simulated = _sample_random_blocks(counts, cube, trials, seed).selectExpr(
        *join_keys, "1 AS trials"
    )

    # Window partitions stay small: k distinct sums require k * (k - 1) / 2 events.
    size_window = Window.partitionBy("block_size")
    tail_count = F.sum("trials").over(size_window.orderBy(F.desc("around")))
    p_values = (
        observed.unionByName(simulated)
        .groupBy(*join_keys)
        .agg(F.sum("trials").alias("trials"))
        .select(
            *join_keys,
            ((tail_count + 1) / (F.sum("trials").over(size_window) + 1)).alias(
                "p_value"
            ),
        )
    )
    joined = bounded_lookup_join(
        blocks, p_values, join_keys, cube.size + NEIGHBOURS * trials
    )
    return joined.select(*CELL_COLUMNS, "n", "block_size", "block_sum", "p_value")


def mann_kendall(
    counts: DataFrame, cube: Cube, z_threshold: float = HOT_Z_THRESHOLD
) -> DataFrame:
    """Return each location's total ``n`` and its Mann-Kendall ``trend_s``, ``z`` and ``trend``."""
    # Tie correction: in a group of t tied counts, the number of earlier ties e runs from 0 to
    # t - 1, and summing 6 * e * (e + 2) over that range gives t * (t - 1) * (2 * t + 5).
    time_steps = build_time_series(counts, cube).selectExpr(
        "cx", "cy", "series", "posexplode(series) AS (position, later)"
    )
    trend_stats = (
        time_steps.selectExpr("*", "explode(sequence(0, position)) AS before")
        .selectExpr(
            "cx", "cy", "position", "later", "before", "series[before] AS earlier"
        )
        .groupBy("cx", "cy", "position", "later")
        .agg(
            F.expr("sum(bigint(sign(later - earlier))) AS signs"),
            F.expr("count_if(before < position AND earlier = later) AS equal"),
        )
        .groupBy("cx", "cy")
        .agg(
            F.expr("sum(later) AS n"),
            F.expr("sum(signs) AS trend_s"),
            F.expr("sum(6 * equal * (equal + 2)) AS tied"),
        )
    )
    num_steps = cube.z.length
    variance = f"({num_steps * (num_steps - 1) * (2 * num_steps + 5)} - tied) / 18"
    return trend_stats.selectExpr(
        "* EXCEPT (tied)",
        f"if(trend_s = 0, 0, (trend_s - sign(trend_s)) / sqrt({variance})) AS z",
    ).withColumn(
        "trend",
        F.when(F.col("z") >= z_threshold, "rising")
        .when(F.col("z") <= -z_threshold, "falling")
        .otherwise("steady"),
    )


def _sample_random_blocks(
    counts: DataFrame, cube: Cube, trials: int, seed: int
) -> DataFrame:
    """Sum the event counts of random neighbours as ``around``, per trial and ``block_size``."""
    draws_sql = (
        f"transform(sequence(1, {DRAWS_PER_TRIAL}), "
        f"draw -> pmod(xxhash64({seed}, id, draw), {cube.size}))"
    )
    sampled_cells = counts.sparkSession.range(trials).selectExpr(
        "id AS trial",
        f"posexplode(slice(array_distinct({draws_sql}), 1, {NEIGHBOURS})) AS (position, cell_no)",
    )
    return (
        cube.with_numbered_cell(sampled_cells, "cell_no")
        .join(counts, list(CELL_COLUMNS), "left")
        .selectExpr(
            "position + 2 AS block_size",
            "sum(coalesce(n, 0)) OVER (PARTITION BY trial ORDER BY position) AS around",
        )
    )
