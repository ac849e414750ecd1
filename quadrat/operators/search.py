"""Spatial queries for one rectangle or location. Each runs as a single scan with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import Box, Point, contains, distance, reach
from quadrat.operators.ordering import top_k


def within_rectangle(
    points: DataFrame, corners: Sequence[float], strict: bool = False
) -> DataFrame:
    """Return the points in the rectangle ``x1, y1, x2, y2``; ``strict`` excludes its boundary."""
    return points.filter(contains(Box.from_corners(*corners), Point.of(), strict))


def within_distance(
    points: DataFrame, centre: Sequence[float], limit: float
) -> DataFrame:
    """Return the points at most ``limit`` from ``centre``, with their ``distance``.

    The bounding box filter enables Parquet row group pruning on a typed table.
    """
    origin, point = Point.of(*centre), Point.of()
    return (
        points.filter(contains(reach(origin.box, limit), point))
        .withColumn("distance", distance(origin, point))
        .filter(F.col("distance") <= limit)
    )


def nearest_to(points: DataFrame, centre: Sequence[float], k: int) -> DataFrame:
    """Return the ``k`` points nearest to ``centre``, with ``rank`` and ``distance``.

    Ties are broken by the lowest ``point_id``.
    """
    with_distance = points.withColumn(
        "distance", distance(Point.of(*centre), Point.of())
    )
    return top_k(with_distance, k, ["distance", "point_id"])
