"""Evaluate a batch of user-entered range and distance queries with two spatial joins."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.functions.parsing import number_sql, with_point, with_rectangle
from quadrat.operators.joins import SpatialJoin
from quadrat.operators.shapes import Circles, Rectangles
from quadrat.workspace import materialise


class SearchRequests:
    """A batch of user-entered queries, each identified by ``request_id``.

    A request has a case-insensitive ``query_name`` and its ``params``: 'rangequery' with
    ``x1,y1,x2,y2``, or 'distancequery' with ``x,y d``. Invalid requests are flagged as
    'unknown_name' or 'bad_params' and do not fail the job.
    """

    def __init__(self, requests: DataFrame) -> None:
        self.parsed = materialise(_parse_requests(requests))
        valid = self.parsed.filter("status = 'ok'")
        boxes = valid.filter("is_range").withColumnRenamed("request_id", "shape_id")
        centres = valid.filter("NOT is_range").withColumnRenamed(
            "request_id", "point_id"
        )
        self.shapes = Rectangles.of(boxes), Circles.around(centres, "reach")

    def boxes(self) -> DataFrame:
        """Return the requests' bounding boxes. Points outside them cannot match."""
        rectangles, circles = (
            shapes.rows.select(*BOX_COLUMNS) for shapes in self.shapes
        )
        return rectangles.union(circles)

    def answer(self, points: DataFrame) -> DataFrame:
        """Return each ``request_id`` with its ``status`` and, if 'ok', its point count ``n``."""
        points = points.select("point_id", "x", "y")
        box_counts, circle_counts = (
            SpatialJoin(shapes, points).counts() for shapes in self.shapes
        )
        counts = box_counts.union(circle_counts).withColumnRenamed(
            "shape_id", "request_id"
        )
        return self.parsed.join(counts, "request_id", "left").selectExpr(
            "request_id",
            "status",
            "CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS n",
        )


def _parse_requests(requests: DataFrame) -> DataFrame:
    tokenised = requests.selectExpr(
        "request_id",
        f"translate(query_name, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS name",
        "array_remove(split(params, ' '), '') AS pieces",
    ).selectExpr(
        "*", "get(pieces, 0) AS shape", f"{number_sql('get(pieces, 1)')} AS reach"
    )
    status_sql = f"""
        CASE
            WHEN name = 'rangequery' THEN
                if(size(pieces) = 1 AND min_x IS NOT NULL, 'ok', 'bad_params')
            WHEN name = 'distancequery' THEN
                if(size(pieces) = 2 AND x IS NOT NULL AND reach IS NOT NULL, 'ok', 'bad_params')
            ELSE 'unknown_name'
        END AS status"""
    return with_point(with_rectangle(tokenised, "shape"), "shape").selectExpr(
        "* EXCEPT (name, pieces, shape)", "name = 'rangequery' AS is_range", status_sql
    )
