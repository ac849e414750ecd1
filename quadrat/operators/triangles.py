"""Triangles defined by ``shape_id`` and the vertex columns ``x1``, ``y1`` to ``x3``, ``y3``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import is_finite_sql
from quadrat.functions.geometry import Point, in_triangle, side, triangle_area
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.shapes import Rectangles

CORNER_COLUMNS = ("x1", "y1", "x2", "y2", "x3", "y3")


def with_area(triangles: DataFrame) -> DataFrame:
    """Add ``area``, which is null unless all six coordinates are finite."""
    is_finite = F.expr(is_finite_sql(*CORNER_COLUMNS))
    return triangles.withColumn("area", F.when(is_finite, triangle_area(*_corners())))


def triangle_join(triangles: DataFrame, points: DataFrame) -> DataFrame:
    """Join each triangle to the points inside it or on its boundary.

    Degenerate or invalid triangles match no points.
    """
    vertices = _corners()
    valid_triangles = triangles.filter(is_finite_sql(*CORNER_COLUMNS)).filter(
        side(*vertices) != 0
    )
    with_bounds = valid_triangles.selectExpr(
        "*",
        "least(x1, x2, x3) AS min_x",
        "least(y1, y2, y3) AS min_y",
        "greatest(x1, x2, x3) AS max_x",
        "greatest(y1, y2, y3) AS max_y",
    )
    return (
        SpatialJoin(Rectangles(with_bounds), points)
        .pairs()
        .filter(in_triangle(*vertices, Point.of()))
        .select(*triangles.columns, *points.columns)
    )


def _corners() -> list[Point]:
    return [Point.of(f"x{vertex}", f"y{vertex}") for vertex in (1, 2, 3)]
