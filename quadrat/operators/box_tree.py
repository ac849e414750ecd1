"""Box intersection joins and aggregations using a hierarchical spatial index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import BOX_COLUMNS, Box, intersects
from quadrat.functions.grid import CURVE_BITS, with_curve_key
from quadrat.operators.regions import Regions, region_box

CURVE_DIGITS = 2 * CURVE_BITS // 4


class BoxTree:
    """A spatial index that groups boxes into regions by the proximity of both their corners.

    Each region stores its bounding box and its core: the maximum of its boxes' lower bounds and the
    minimum of their upper bounds. A query box disjoint from the bounding box intersects none of
    them, and one that intersects the core intersects all. Other box columns must be fixed-width.
    """

    def __init__(self, boxes: DataFrame, weights: Sequence[str] = ()) -> None:
        self.values = {name: name for name in weights} or {"n": "1L"}
        aggregations = {
            f"region_{name}": (F.sum, value) for name, value in self.values.items()
        }
        for name in BOX_COLUMNS:
            bbox_agg, core_agg = (
                (F.min, F.max) if name.startswith("min") else (F.max, F.min)
            )
            aggregations[f"region_{name}"] = bbox_agg, f"other_{name}"
            aggregations[f"core_{name}"] = core_agg, f"other_{name}"
        rename_map = {name: f"other_{name}" for name in BOX_COLUMNS}
        keyed_boxes = _with_corner_key(boxes).withColumnsRenamed(rename_map)
        sort_cols = ["curve_key", *keyed_boxes.drop("curve_key").columns]
        self.regions = Regions.nest(keyed_boxes, sort_cols, aggregations)

    def meeting(self, queries: DataFrame) -> DataFrame:
        """Join each query to the boxes it intersects, with their bounds as ``other_min_x`` etc."""
        candidates = self.regions.descend(
            self.regions.start(queries), intersects(Box.of(), region_box())
        )
        return self.regions.step_to_points(candidates).filter(
            intersects(Box.of(), Box.of("other_"))
        )

    def partial_totals(self, queries: DataFrame, by: str) -> DataFrame:
        """Return partial aggregates for ``totals``, one per fully matched region or single box."""
        predicates = (
            intersects(Box.of(), Box.of(prefix))
            for prefix in ("region_", "core_", "other_")
        )
        frontier = self.regions.start(queries.select(by, *BOX_COLUMNS), by)
        return self.regions.matches(frontier, by, *predicates, **self.values)

    def totals(self, queries: DataFrame, by: str) -> DataFrame:
        """Sum the weights of the boxes each query intersects, or count them as ``n`` if unweighted.

        Queries with no matches are omitted.
        """
        sums = (F.sum(name).alias(name) for name in self.values)
        return self.partial_totals(queries, by).groupBy(by).agg(*sums)


def _with_corner_key(boxes: DataFrame) -> DataFrame:
    """Add a ``curve_key`` that interleaves the hex digits of two opposite corners' keys."""
    with_lower_key = with_curve_key(boxes, "min_x", "min_y").withColumnRenamed(
        "curve_key", "_lower"
    )
    with_both_keys = with_curve_key(with_lower_key, "max_x", "max_y")
    digits = (
        f"hex(({key} >> {4 * position}) & 15)"
        for position in reversed(range(CURVE_DIGITS))
        for key in ("_lower", "curve_key")
    )
    return with_both_keys.withColumn(
        "curve_key", F.expr(f"concat({', '.join(digits)})")
    ).drop("_lower")
