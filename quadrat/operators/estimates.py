"""Approximate queries using samples sized by error tolerance rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.operators.joins import SpatialJoin
from quadrat.operators.skew import bounded_lookup_join
from quadrat.operators.zones import Zones
from quadrat.workspace import materialise

# The error tolerance must be at least this many standard errors of the estimate.
STANDARD_ERRORS = 6

# Expected sample count for a location exactly at the frequency threshold.
EXPECTED_HITS = 200

# Oversample pairs by this factor so that one attempt is usually enough.
SAMPLE_HEADROOM = 10


class Sample(NamedTuple):
    """A Bernoulli sample of points, with its row count and sampling rate."""

    points: DataFrame
    size: int
    rate: float


def sample_points(
    records: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    at_least: int,
    seed: int = 0,
) -> Sample:
    """Sample a minimum of ``at_least`` valid points, or all of them if there are fewer.

    Records are sampled before parsing to save parsing time. If too many are invalid, sampling is
    retried at a higher rate.
    """
    rate = min(1.0, 1.1 * at_least / max(records.count(), 1))
    while True:
        points = materialise(parse(records.sample(rate, seed)).select("x", "y"))
        sample_size = points.count()
        if sample_size >= at_least or rate == 1.0:
            return Sample(points, sample_size, rate)
        rate = min(1.0, rate * 1.5 * at_least / max(sample_size, 1))


def required_sample_size(relative_error: float, share_error: float) -> int:
    """Return the sample size needed to estimate a count n out of a total T within tolerance.

    The tolerance is ``relative_error * n + share_error * T``. Relative to the standard error, it
    is tightest when its two terms are equal.
    """
    return int(STANDARD_ERRORS**2 / (4 * relative_error * share_error))


def estimate_zone_counts(zones: Zones, sample: Sample) -> DataFrame:
    """Return every ``zone_id`` with an ``estimate`` of its point count."""
    scaled_count = F.rint(F.col("n") / sample.rate).cast("long")
    return zones.with_totals(zones.count(sample.points)).select(
        "zone_id", scaled_count.alias("estimate")
    )


def find_frequent_locations(
    records: DataFrame, parse: Callable[[DataFrame], DataFrame], share: float
) -> DataFrame:
    """Return the locations ``x``, ``y`` with at least ``share`` of all points, and their count ``n``.

    Sampling selects at most ``2 / share`` heavy-hitter candidates and misses a frequent location
    with probability below 1e-13. A single scan then counts the candidates exactly, so the long
    tail of infrequent locations is never shuffled.
    """
    sample = sample_points(records, parse, int(EXPECTED_HITS / share))
    candidates = (
        sample.points.groupBy("x", "y")
        .count()
        .filter(F.col("count") >= sample.size * share / 2)
        .selectExpr("x", "y", "struct(x, y) AS place")
    )
    joined = bounded_lookup_join(
        parse(records), candidates, ["x", "y"], int(2 / share) + 1, "left"
    )
    counts = materialise(
        joined.groupBy("place.x", "place.y").agg(F.count("*").alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(
        F.col("x").isNotNull() & (F.col("n") >= share * (1 - 1e-12) * total)
    )


def estimate_pair_count(join: SpatialJoin, relative_error: float) -> int:
    """Estimate the cardinality of ``join`` in time that scales with its inputs, not its output.

    Sampling is pairwise independent, so a sample of m pairs has a relative standard error of at
    most 1 / sqrt(m), regardless of data skew. The sampling rate increases until m is large enough
    or every pair is counted.
    """
    min_sample_size = (STANDARD_ERRORS / relative_error) ** 2
    estimate = join.grid.box_count + join.hot_cells.pairs
    while True:
        inverse_rate = max(1, int(estimate / (SAMPLE_HEADROOM * min_sample_size)))
        sample_size = join.pairs(inverse_rate).count()
        if sample_size >= min_sample_size or inverse_rate == 1:
            return sample_size * inverse_rate
        estimate = max(sample_size, 1) * inverse_rate
