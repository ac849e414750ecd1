"""Rectangle overlap operators: intersection self-joins, dissolve and uncovered points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions import geometry
from quadrat.functions.geometry import BOX_COLUMNS, Box, Point
from quadrat.operators.box_grid import CELL_KEY, BoxGrid
from quadrat.operators.components import with_component
from quadrat.operators.shapes import distinct_boxes
from quadrat.operators.skew import (
    broadcast_or_salted_join,
    bounded_lookup_join,
    repartition_small_input,
)
from quadrat.workspace import materialise


def find_intersecting_pairs(boxes: DataFrame) -> DataFrame:
    """Return each pair of overlapping or touching boxes once, prefixing the second with ``other_``.

    Two boxes may share several cells. The pair is kept only in the cell containing the lower-left
    corner of their intersection, which deduplicates without a ``distinct``.
    """
    grid = BoxGrid.fit(boxes)
    in_corner_cell = " AND ".join(
        f"cell_{axis} = {grid.cell_sql(f'greatest(min_{axis}, other_min_{axis})')}"
        for axis in "xy"
    )
    return (
        _intersections_per_cell(grid, grid.entries())
        .filter(
            f"(home_layer < layer OR shape_id < other_shape_id) AND {in_corner_cell}"
        )
        .drop("home_layer", *CELL_KEY)
    )


def overlap_join(boxes: DataFrame) -> DataFrame:
    """Return ``left_id`` < ``right_id``, ``overlap_area`` and ``nested`` per intersecting pair."""
    box, other_box = Box.of(), Box.of("other_")
    return find_intersecting_pairs(boxes.select("shape_id", *BOX_COLUMNS)).select(
        F.least("shape_id", "other_shape_id").alias("left_id"),
        F.greatest("shape_id", "other_shape_id").alias("right_id"),
        geometry.area(geometry.intersection(box, other_box)).alias("overlap_area"),
        (geometry.covers(box, other_box) | geometry.covers(other_box, box)).alias(
            "nested"
        ),
    )


def dissolve(boxes: DataFrame) -> DataFrame:
    """Group intersecting boxes into connected components.

    Returns ``shape_id``, ``group_id`` (the lowest id in the group) and ``group_size``.
    """
    unique_boxes = materialise(distinct_boxes(boxes))
    grid = BoxGrid.fit(unique_boxes.drop("copies"))
    edges = _intersections_per_cell(grid, grid.outermost_entries()).select(
        "shape_id", "other_shape_id"
    )
    components = materialise(
        with_component(unique_boxes, "shape_id", edges).drop("shape_id")
    )
    component_sizes = components.groupBy("component").agg(
        F.sum("copies").alias("group_size")
    )
    component_lookup = bounded_lookup_join(
        components, component_sizes, ["component"], grid.box_count
    )
    boxes = boxes.select("shape_id", *BOX_COLUMNS)
    labelled_boxes = bounded_lookup_join(
        boxes, component_lookup, BOX_COLUMNS, grid.box_count
    )
    return labelled_boxes.selectExpr("shape_id", "component AS group_id", "group_size")


def find_uncovered_points(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the points not covered by any box. Points on a boundary count as covered."""
    grid = BoxGrid.fit(materialise(distinct_boxes(boxes).drop("copies")))
    locations = points.select("x", "y").distinct()
    covered = (
        grid.candidates(locations, grid.outermost_entries())
        .filter(geometry.contains(Box.of(), Point.of()))
        .selectExpr("x", "y", "true AS covered")
        .distinct()
    )
    flagged = broadcast_or_salted_join(points, materialise(covered), ["x", "y"], "left")
    return flagged.filter("covered IS NULL").select(*points.columns)


def _intersections_per_cell(grid: BoxGrid, entries: DataFrame) -> DataFrame:
    """Join each box to the ``entries`` it intersects on its own or a coarser layer, per cell."""
    other_entries = entries.select(
        *CELL_KEY, *(F.col(name).alias(f"other_{name}") for name in grid.boxes.columns)
    )
    probe_entries = repartition_small_input(
        grid.entries(coarser_layers_too=True), "shape_id"
    )
    return grid.join(probe_entries, other_entries).filter(
        geometry.intersects(Box.of(), Box.of("other_"))
    )
