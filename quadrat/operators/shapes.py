"""Tables of rectangles and circles, with the spatial predicates used by joins and searches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions import geometry
from quadrat.functions.columns import ColumnLike, as_column
from quadrat.functions.geometry import BOX_COLUMNS, Box, Point


@dataclass(frozen=True)
class Rectangles:
    """Rectangles that include their boundary unless ``strict`` is set."""

    rows: DataFrame
    strict: bool = False

    @classmethod
    def of(cls, boxes: DataFrame, strict: bool = False) -> Rectangles:
        """Create rectangles from the ids and bounds of ``boxes``, dropping other columns."""
        return cls(boxes.select("shape_id", *BOX_COLUMNS), strict)

    def holds(self, point: Point) -> Column:
        """Test whether the shape contains ``point``."""
        return geometry.contains(Box.of(), point, self.strict)

    def holds_all(self, box: Box) -> Column:
        """Test whether the shape fully contains ``box``."""
        return geometry.covers(Box.of(), box, self.strict)

    def may_hold_any(self, box: Box) -> Column:
        """Test whether the shape may intersect ``box``, with no false negatives."""
        return geometry.intersects(Box.of(), box, self.strict)


@dataclass(frozen=True)
class Circles:
    """Circles defined by ``centre_x``, ``centre_y`` and ``radius``, including their boundary."""

    rows: DataFrame

    @classmethod
    def around(
        cls, points: DataFrame, radius: ColumnLike, *extra_columns: Column | str
    ) -> Circles:
        """Create a circle around each point, reusing its id. Drop rows with a negative radius."""
        radius_col = as_column(radius).cast("double")
        circles = points.filter(radius_col >= 0).select(
            F.expr("point_id AS shape_id"),
            F.expr("x AS centre_x"),
            F.expr("y AS centre_y"),
            radius_col.alias("radius"),
            *geometry.reach(Point.of().box, radius_col).named(),
            *extra_columns,
        )
        return cls(circles)

    @property
    def centre(self) -> Point:
        """The centre of each circle."""
        return Point.of("centre_x", "centre_y")

    def holds(self, point: Point) -> Column:
        """Test whether the shape contains ``point``."""
        return geometry.distance(self.centre, point) <= F.col("radius")

    def holds_all(self, box: Box) -> Column:
        """Test whether the shape fully contains ``box``."""
        return geometry.max_box_distance(self.centre.box, box) <= F.col("radius")

    def may_hold_any(self, box: Box) -> Column:
        """Test whether the shape may intersect ``box``, with no false negatives."""
        return geometry.min_box_distance(self.centre.box, box) <= F.col("radius")


Shapes = Rectangles | Circles


def buffer_points(points: DataFrame, radius: float) -> DataFrame:
    """Add a constant ``radius`` and each circle's bounding box, without clipping or wrapping."""
    box = geometry.expand_box(Point.of().box, radius)
    return points.select("*", F.lit(float(radius)).alias("radius"), *box.named())


def distinct_locations(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by location, keeping the lowest ``point_id`` and the row count as ``copies``."""
    return points.groupBy("x", "y", *extra_keys).agg(
        F.min("point_id").alias("point_id"), F.count("*").alias("copies")
    )


def distinct_boxes(boxes: DataFrame) -> DataFrame:
    """Deduplicate rectangles, keeping the lowest ``shape_id`` and the row count as ``copies``."""
    return boxes.groupBy(*BOX_COLUMNS).agg(
        F.min("shape_id").alias("shape_id"), F.count("*").alias("copies")
    )
