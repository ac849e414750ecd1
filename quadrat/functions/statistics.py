"""Spatial statistics expressions. Undefined results are null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_LIMIT = 3.0
TAIL_TERMS = 50


def getis_ord_z(
    block_sum: Column,
    block_size: Column,
    num_cells: Column,
    mean: Column,
    stddev: Column,
) -> Column:
    """Compute the Gi* z-score of Ord and Getis (1995) with binary weights."""
    size = block_size.cast("double")
    variance_factor = F.try_divide(size * num_cells - size * size, num_cells - 1)
    return _standardise(block_sum - mean * size, stddev, variance_factor)


def getis_ord_score(
    block_sum: Column,
    block_size: Column,
    num_cells: Column,
    mean: Column,
    stddev: Column,
) -> Column:
    """Compute the Gi* variant used for ranking in hot-cell reports.

    The variance factor divides by ``num_cells`` and then subtracts 1, whereas the z-score divides
    by ``num_cells - 1``. This slightly favours cells on the cube boundary, so use ``getis_ord_z``
    for significance testing.
    """
    size = block_size.cast("double")
    variance_factor = (size * num_cells - size * size) / num_cells - 1
    return _standardise(block_sum - mean * size, stddev, variance_factor)


def normal_tail(z: Column) -> Column:
    """Compute the standard normal upper-tail probability, to about twelve significant digits.

    Uses a power series near the centre and Laplace's continued fraction in the tail.
    """
    abs_z = F.abs(z)
    pdf = F.exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
    terms = F.sequence(F.lit(TAIL_TERMS), F.lit(1))
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, k: 1 + acc * abs_z * abs_z / (2 * k + 1)
    )
    fraction = F.aggregate(terms, abs_z, lambda acc, k: abs_z + k / acc)
    tail = F.when(abs_z < SERIES_LIMIT, 0.5 - pdf * abs_z * series).otherwise(
        pdf / fraction
    )
    return F.when(z < 0, 1 - tail).otherwise(tail)


def _standardise(deviation: Column, stddev: Column, var_factor: Column) -> Column:
    return F.when(
        (stddev > 0) & (var_factor > 0), deviation / (stddev * F.sqrt(var_factor))
    )
