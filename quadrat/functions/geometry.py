"""Planar and spherical geometry on plain double columns."""

from __future__ import annotations

import operator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrat.functions.columns import ColumnLike, as_column

BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
EARTH_RADIUS_METRES = 6371008.8


class Point(NamedTuple):
    """A 2D point, where ``x`` is longitude and ``y`` is latitude."""

    x: Column
    y: Column

    @classmethod
    def of(cls, x: ColumnLike = "x", y: ColumnLike = "y") -> Point:
        """Create a point from two columns or literals."""
        return cls(as_column(x), as_column(y))

    @property
    def box(self) -> Box:
        """The point's zero-size bounding box."""
        return Box(self.x, self.y, self.x, self.y)


class Box(NamedTuple):
    """An axis-aligned rectangle defined by its min and max bounds."""

    min_x: Column
    min_y: Column
    max_x: Column
    max_y: Column

    @classmethod
    def of(cls, prefix: str = "") -> Box:
        """Create a box from the columns ``<prefix>min_x`` to ``<prefix>max_y``."""
        return cls(*(F.col(prefix + name) for name in BOX_COLUMNS))

    @classmethod
    def from_corners(
        cls, x1: ColumnLike, y1: ColumnLike, x2: ColumnLike, y2: ColumnLike
    ) -> Box:
        """Create a box from any two opposite corners."""
        a, b = Point.of(x1, y1), Point.of(x2, y2)
        return cls(
            F.least(a.x, b.x),
            F.least(a.y, b.y),
            F.greatest(a.x, b.x),
            F.greatest(a.y, b.y),
        )

    def named(self, prefix: str = "") -> list[Column]:
        """Return the four bounds aliased to their standard names, for ``select`` or ``agg``."""
        return [bound.alias(prefix + name) for name, bound in zip(BOX_COLUMNS, self)]


def bounding_box_agg(box: Box) -> Box:
    """Return aggregate expressions for the bounding box of all boxes in a group."""
    return Box(F.min(box.min_x), F.min(box.min_y), F.max(box.max_x), F.max(box.max_y))


def expand_box(box: Box, margin: Column | float) -> Box:
    """Expand ``box`` by ``margin`` on every side."""
    return Box(
        box.min_x - margin, box.min_y - margin, box.max_x + margin, box.max_y + margin
    )


def reach(box: Box, radius: Column | float) -> Box:
    """Buffer ``box`` to cover every point whose computed distance from it is at most ``radius``."""
    return expand_box(box, pad_radius(radius))


def pad_radius(radius: Column | float) -> Column | float:
    """Pad ``radius`` slightly, because floating-point error can underestimate a distance."""
    return radius * (1 + 1e-9) + 1e-150


def covers(outer: Box, inner: Box, strict: bool = False) -> Column:
    """Check whether ``outer`` fully contains ``inner``. ``strict`` excludes the boundary."""
    compare = operator.lt if strict else operator.le
    return (
        compare(outer.min_x, inner.min_x)
        & compare(inner.max_x, outer.max_x)
        & compare(outer.min_y, inner.min_y)
        & compare(inner.max_y, outer.max_y)
    )


def contains(box: Box, point: Point, strict: bool = False) -> Column:
    """Check whether ``box`` contains ``point``. ``strict`` excludes the boundary."""
    return covers(box, point.box, strict)


def intersects(a: Box, b: Box, strict: bool = False) -> Column:
    """Check whether two boxes intersect. ``strict`` excludes boxes that only touch."""
    compare = operator.lt if strict else operator.le
    return (
        compare(a.min_x, b.max_x)
        & compare(b.min_x, a.max_x)
        & compare(a.min_y, b.max_y)
        & compare(b.min_y, a.max_y)
    )


def intersection(a: Box, b: Box) -> Box:
    """Return the intersection of two boxes, assuming they intersect."""
    return Box(
        F.greatest(a.min_x, b.min_x),
        F.greatest(a.min_y, b.min_y),
        F.least(a.max_x, b.max_x),
        F.least(a.max_y, b.max_y),
    )


def area(box: Box) -> Column:
    """Return the area of ``box``."""
    return (box.max_x - box.min_x) * (box.max_y - box.min_y)


def squared_distance(a: Point, b: Point) -> Column:
    """Return the squared Euclidean distance between two points."""
    dx, dy = a.x - b.x, a.y - b.y
    return dx * dx + dy * dy


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points."""
    return F.sqrt(squared_distance(a, b))


def min_box_distance(a: Box, b: Box) -> Column:
    """Return a lower bound on ``distance`` between any point in ``a`` and any point in ``b``.

    Every step of the distance formula is also monotonic in floating point, so this bound and
    ``max_box_distance`` hold exactly, without a tolerance.
    """
    dx = F.greatest(a.min_x - b.max_x, b.min_x - a.max_x, F.lit(0.0))
    dy = F.greatest(a.min_y - b.max_y, b.min_y - a.max_y, F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def max_box_distance(a: Box, b: Box) -> Column:
    """Return an upper bound on ``distance`` between any point in ``a`` and any point in ``b``."""
    dx = F.greatest(a.max_x - b.min_x, b.max_x - a.min_x)
    dy = F.greatest(a.max_y - b.min_y, b.max_y - a.min_y)
    return F.sqrt(dx * dx + dy * dy)


def triangle_area(a: Point, b: Point, c: Point) -> Column:
    """Return the area of a triangle in either winding order, using the shoelace formula."""
    return F.abs(0.5 * (a.x * (b.y - c.y) + b.x * (c.y - a.y) + c.x * (a.y - b.y)))


def side(a: Point, b: Point, point: Point) -> Column:
    """Return the orientation of ``point`` relative to the line from ``a`` to ``b``.

    The cross product is positive to the left of the line, negative to the right and zero on it.
    """
    return (b.x - a.x) * (point.y - a.y) - (b.y - a.y) * (point.x - a.x)


def in_triangle(a: Point, b: Point, c: Point, point: Point) -> Column:
    """Check whether ``point`` is inside a triangle or on its boundary, in either winding order."""
    orientations = side(a, b, point), side(b, c, point), side(c, a, point)
    return (F.least(*orientations) >= 0) | (F.greatest(*orientations) <= 0)


def great_circle_metres(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_dy = F.sin(F.radians(b.y - a.y) / 2)
    sin_dx = F.sin(F.radians(b.x - a.x) / 2)
    haversine = F.pow(sin_dy, 2) + F.cos(F.radians(a.y)) * F.cos(
        F.radians(b.y)
    ) * F.pow(sin_dx, 2)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
