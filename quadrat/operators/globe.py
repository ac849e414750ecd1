"""Great-circle distance join, in metres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import with_columns_evaluated_once
from quadrat.functions.geometry import EARTH_RADIUS_METRES, Point, great_circle_metres
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.shapes import Rectangles

VALID_LON_LAT = "x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90"


def great_circle_join(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``metres`` for point pairs at most ``metres`` apart.

    Handles pairs across the antimeridian or a pole. Points with invalid coordinates are dropped.
    """
    boxes = _cap_bounding_boxes(left.filter(VALID_LON_LAT), max(metres, 0.0))
    points = right.filter(VALID_LON_LAT).select("point_id", "x", "y")
    candidate_pairs = SpatialJoin(Rectangles(boxes), points).pairs()
    distance = great_circle_metres(Point.of("centre_x", "centre_y"), Point.of())
    return (
        with_columns_evaluated_once(candidate_pairs, metres=distance)
        .filter(F.col("metres") <= metres)
        .selectExpr("shape_id AS left_id", "point_id AS right_id", "metres")
    )


def _cap_bounding_boxes(centres: DataFrame, metres: float) -> DataFrame:
    """Return disjoint longitude/latitude bounding boxes for the spherical cap around each centre.

    A cap containing a pole spans all longitudes. One crossing the antimeridian gets a box per side.
    """
    angular_radius = metres / EARTH_RADIUS_METRES * (1 + 1e-6) + 1e-12
    lat_delta = math.degrees(angular_radius)
    x, y = Point.of()
    contains_pole = F.abs(y) + lat_delta >= 90
    sin_lon_delta = F.least(math.sin(angular_radius) / F.cos(F.radians(y)), F.lit(1.0))
    lon_delta = F.degrees(F.asin(sin_lon_delta))
    caps = centres.select(
        F.col("point_id").alias("shape_id"),
        x.alias("centre_x"),
        y.alias("centre_y"),
        (y - lat_delta).alias("min_y"),
        (y + lat_delta).alias("max_y"),
        F.when(contains_pole, -180.0).otherwise(x - lon_delta).alias("west"),
        F.when(contains_pole, 180.0).otherwise(x + lon_delta).alias("east"),
        F.explode(
            F.when(contains_pole, F.lit([0])).otherwise(F.lit([-360, 0, 360]))
        ).alias("turn"),
    )
    return caps.selectExpr(
        "* EXCEPT (west, east, turn)", "west + turn AS min_x", "east + turn AS max_x"
    ).filter("min_x <= 180 AND max_x >= -180")
