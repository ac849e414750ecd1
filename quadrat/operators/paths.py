"""Intersect rides, modelled as straight line segments, with zones."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import BOX_COLUMNS, Box, Point, contains, distance, side
from quadrat.operators.box_tree import BoxTree
from quadrat.operators.zones import Zones


def compute_through_traffic(zones: Zones, rides: DataFrame) -> DataFrame:
    """Return each zone's count of intersecting paths ``n`` and their total ``path_length`` in it.

    ``passing`` counts the paths with neither endpoint in the zone. A path runs from ``x``, ``y``
    to ``to_x``, ``to_y``. Rides are joined map-side as long as the zone table is small.
    """
    start = Point.of()
    end = Point.of("to_x", "to_y")
    zone = Box.of("other_")
    paths = rides.select(
        "x", "y", "to_x", "to_y", *Box.from_corners(*start, *end).named()
    )
    corners = product((zone.min_x, zone.max_x), (zone.min_y, zone.max_y))
    orientations = [side(start, end, Point(*corner)) for corner in corners]
    totals = (
        BoxTree(zones.rows.select("zone_id", *BOX_COLUMNS))
        .meeting(paths)
        .filter((F.least(*orientations) <= 0) & (F.greatest(*orientations) >= 0))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(~contains(zone, start) & ~contains(zone, end)).alias("passing"),
            F.sum(distance(start, end) * _clipped_fraction(zone, start, end)).alias(
                "path_length"
            ),
        )
    )
    return zones.with_totals(totals).select(*totals.columns)


def _clipped_fraction(box: Box, start: Point, end: Point) -> Column:
    """Return the fraction of a path inside a box it intersects, using Liang-Barsky clipping.

    If a coordinate is constant along the path, that axis yields null parameters and sets no limit.
    """
    t_by_axis = [
        [F.try_divide(edge - origin, target - origin) for edge in edges]
        for origin, target, *edges in zip(start, end, box[:2], box[2:])
    ]
    t_enter = F.greatest(F.lit(0.0), *(F.least(*t_values) for t_values in t_by_axis))
    t_exit = F.least(F.lit(1.0), *(F.greatest(*t_values) for t_values in t_by_axis))
    return F.greatest(t_exit - t_enter, F.lit(0.0))
