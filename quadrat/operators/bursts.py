"""Local burst detection with the space-time permutation scan statistic (Kulldorff et al., 2005)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quadrat.functions.columns import array_sql
from quadrat.functions.grid import explode_to_neighbour_cells
from quadrat.operators.cube import Cube, build_time_series
from quadrat.operators.skew import repartition_small_input
from quadrat.workspace import materialise, create_small_df

SHORTLIST_ROWS = 10_000
BURST_SCHEMA = (
    "rank int, cx long, cy long, side int, start long, length int, "
    "n long, expected double, llr double"
)


def scan_bursts(
    counts: DataFrame,
    cube: Cube,
    sides: Sequence[int] = (1, 3, 5),
    max_length: int = 7,
    picks: int = 10,
    shortlist_rows: int = SHORTLIST_ROWS,
) -> DataFrame:
    """Return the top ``picks`` non-overlapping bursts, in descending order of score.

    A candidate is a square with one of the odd ``sides``, centred on ``cx``, ``cy`` and spanning
    ``length`` time steps from ``start``. Its log-likelihood ratio ``llr`` compares the observed
    count ``n`` with the count ``expected`` if location and time were independent.

    Spark scores all candidates, and the driver selects greedily from a shortlist of the best. If
    the shortlist is exhausted, candidates that overlap no selected burst are ranked again, so the
    result is exact. ``counts`` is scanned twice; pass a stored or checkpointed table.
    """
    candidates = _candidates(counts, cube, sides, max_length)
    sort_cols = [F.desc("llr"), "side", "length", "cx", "cy", "start"]
    selected: list[Row] = []
    while len(selected) < picks:
        remaining = candidates
        for burst in selected:
            remaining = remaining.filter(~_overlaps(candidates, burst, F.abs))
        shortlist = remaining.orderBy(*sort_cols).limit(shortlist_rows).collect()
        for candidate in shortlist:
            if len(selected) < picks and not any(
                _overlaps(candidate, burst, abs) for burst in selected
            ):
                selected.append(candidate)
        if len(shortlist) < shortlist_rows:
            break
    ranked = [(rank, *burst) for rank, burst in enumerate(selected, start=1)]
    return create_small_df(counts.sparkSession, ranked, BURST_SCHEMA)


def _overlaps(left, right, abs_fn):
    """Test whether two candidates share a cube cell. Accepts collected rows or DataFrames."""
    side_sum = left["side"] + right["side"]
    return (
        (2 * abs_fn(left["cx"] - right["cx"]) < side_sum)
        & (2 * abs_fn(left["cy"] - right["cy"]) < side_sum)
        & (left["start"] < right["start"] + right["length"])
        & (left["start"] + left["length"] > right["start"])
    )


def _candidates(
    counts: DataFrame, cube: Cube, sides: Sequence[int], max_length: int
) -> DataFrame:
    """Score candidates with more events than expected, using two prefix-sum lookups per count."""
    step_totals = dict(counts.groupBy("cz").agg(F.sum("n")).collect())
    steps = range(cube.z.first, cube.z.last + 1)
    prefix_sums = list(
        accumulate((step_totals.get(step, 0) for step in steps), initial=0)
    )
    total_sql = f"{prefix_sums[-1]}L"
    prefix_sums_sql = array_sql(prefix_sums, "DOUBLE")
    period_total_sql = (
        f"({prefix_sums_sql}[offset + length] - {prefix_sums_sql}[offset])"
    )
    return (
        materialise(_compute_square_prefix_sums(counts, cube, sides))
        .selectExpr("*", f"explode(sequence(0, {len(steps) - 1})) AS offset")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_length}, {len(steps)} - offset))) AS length",
        )
        .selectExpr(
            "cx",
            "cy",
            "side",
            f"offset + {cube.z.first}L AS start",
            "length",
            "running[offset + length] - running[offset] AS n",
            f"try_divide(running[{len(steps)}] * {period_total_sql}, {total_sql}) AS expected",
        )
        .filter("n > expected")
        .selectExpr(
            "*",
            "n * ln(n / expected) "
            f"+ ({total_sql} - n) * ln(({total_sql} - n) / ({total_sql} - expected)) AS llr",
        )
    )


def _compute_square_prefix_sums(
    counts: DataFrame, cube: Cube, sides: Sequence[int]
) -> DataFrame:
    """Return each square with ``running``: prefix sums of its counts over time, from 0 to total."""
    series = build_time_series(counts, cube).withColumn(
        "side", F.explode(F.lit(list(sides)))
    )
    series = explode_to_neighbour_cells(series, ["cx", "cy"], "side DIV 2")
    series_sum_sql = (
        f"aggregate(collect_list(series), array_repeat(0L, {cube.z.length}), "
        "(sums, cell) -> zip_with(sums, cell, (a, b) -> a + b))"
    )
    prefix_sums_sql = (
        f"aggregate({series_sum_sql}, array(0L), "
        "(sums, n) -> concat(sums, array(element_at(sums, -1) + n)))"
    )
    return (
        repartition_small_input(series.filter(cube.in_area()), "cx", "cy", "side")
        .groupBy("cx", "cy", "side")
        .agg(F.expr(f"{prefix_sums_sql} AS running"))
    )
