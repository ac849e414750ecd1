"""Hierarchical spatial index whose regions adapt to the density of points or boxes.

Items are sorted along a space-filling curve. Every 16 consecutive items form a level 1 region,
every 16 of those form a level 2 region, and so on. Each region stores aggregates of its items;
for points, these are the count and the bounding box.

Shapes traverse the index top-down, one equi-join per step, to find the regions they may intersect.
Regions within a level stay balanced, even if a third of the points share one location. The upper
levels are small enough to broadcast; below them, each shuffle descends two levels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import with_columns_evaluated_once
from quadrat.functions.geometry import Box, Point
from quadrat.functions.grid import with_curve_key
from quadrat.operators.ordering import Order, number_rows
from quadrat.operators.shapes import Shapes
from quadrat.operators.skew import (
    JoinType,
    fits_broadcast,
    salted_join,
    repartition_small_input,
)
from quadrat.workspace import as_table, materialise

LEVEL_BITS = 4

# The level of individual items, below the leaf regions.
ITEM_LEVEL = 0

# Maps each region column to an aggregate function and the per-item SQL expression it aggregates.
Summaries = Mapping[str, tuple[Callable[[Column | str], Column], str]]

POINT_SUMMARIES: Summaries = {
    "region_n": (F.sum, "1L"),
    "region_min_x": (F.min, "x"),
    "region_min_y": (F.min, "y"),
    "region_max_x": (F.max, "x"),
    "region_max_y": (F.max, "y"),
}


def region_box() -> Box:
    """Return the bounding box of each row's current region."""
    return Box.of("region_")


@dataclass(frozen=True)
class Regions:
    """A region hierarchy and its points (or other fixed-width items), tagged by leaf ``region``."""

    points: DataFrame
    regions: DataFrame
    point_count: int

    @classmethod
    def build(cls, points: DataFrame) -> Regions:
        """Build an index over ``points``, materialised in the shared directory."""
        keyed = with_curve_key(points.select("point_id", "x", "y"))
        return cls.nest(keyed, ["curve_key", "x", "y", "point_id"], POINT_SUMMARIES)

    @classmethod
    def nest(cls, items: DataFrame, order: Order, summaries: Summaries) -> Regions:
        """Build an index over any ``items`` sorted by ``order``, which may use ``curve_key``."""
        ordered, count = number_rows(items, order)
        indexed_items = ordered.drop("curve_key").selectExpr(
            "* EXCEPT (position)", f"(position - 1) >> {LEVEL_BITS} AS region"
        )
        leaves = indexed_items.groupBy("region").agg(
            *(
                agg_func(F.expr(expr)).alias(name)
                for name, (agg_func, expr) in summaries.items()
            )
        )
        regions = (
            leaves.selectExpr(
                "*", f"explode(sequence(1, {_top_level(count)})) AS level"
            )
            .groupBy(
                "level", F.expr(f"region >> ({LEVEL_BITS} * (level - 1)) AS region")
            )
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in summaries.items()
                )
            )
        )
        return cls(indexed_items, materialise(regions), count)

    @cached_property
    def levels(self) -> list[int]:
        """The levels visited during traversal, from the top down."""
        top, *lower = range(_top_level(self.point_count), ITEM_LEVEL, -1)
        return [
            top,
            *(level for level in lower if self._is_small(level) or level % 2 == 0),
        ]

    def start(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Assign ``rows``, identified by ``keys``, to the root region above the top level."""
        return repartition_small_input(rows, *keys).selectExpr("*", "0L AS region")

    def step_down(self, rows: DataFrame, level: int) -> DataFrame:
        """Expand each row's region from the last visited level into its subregions at ``level``."""
        return self._enter(self._leave(rows, level), level)

    def step_to_points(self, rows: DataFrame) -> DataFrame:
        """Expand each row's region from the lowest traversal level into its points."""
        return self.step_down(rows, ITEM_LEVEL)

    def descend(
        self, rows: DataFrame, may_match: Column, to_level: int = 1
    ) -> DataFrame:
        """Traverse from the root to about ``to_level``, pairing rows with candidate regions."""
        for level in self.levels:
            rows = self.step_down(rows, level).filter(may_match)
            if level <= to_level:
                break
        return rows

    def assign(self, shapes: Shapes, to_level: int = 1) -> DataFrame:
        """Pair each shape with every low-level ``region`` that may contain a matching point."""
        root_rows = self.start(shapes.rows, "shape_id")
        return self.descend(root_rows, shapes.may_hold_any(region_box()), to_level)

    def pairs(self, shapes: Shapes) -> DataFrame:
        """Join each shape to the points it contains."""
        return self.step_to_points(self.assign(shapes)).filter(shapes.holds(Point.of()))

    def counts(self, shapes: Shapes, by: str = "shape_id") -> DataFrame:
        """Return the point count ``n`` per non-empty shape, or summed ``by`` another column.

        A shape containing m points tests only about sqrt(m) of them, along its boundary.
        """
        box = region_box()
        predicates = (
            shapes.may_hold_any(box),
            shapes.holds_all(box),
            shapes.holds(Point.of()),
        )
        partial_counts = self.matches(
            self.start(shapes.rows, "shape_id"), by, *predicates, n="1L"
        )
        return partial_counts.groupBy(by).agg(F.sum("n").alias("n"))

    def matches(
        self,
        rows: DataFrame,
        by: str,
        may_match: Column,
        all_match: Column,
        item_match: Column,
        **metrics: str,
    ) -> DataFrame:
        """Return ``by`` and partial sums of integer ``metrics`` over the items each row matches.

        ``rows`` must come from ``start``. The predicates test whether a row may match any item in
        a region (``may_match``), matches all of them (``all_match``), or matches a given item
        (``item_match``). A fully matched region contributes its ``region_<name>`` sums without
        being expanded; such rows exit the traversal before the next shuffle.
        """
        region_sums = F.struct(
            *(F.col(f"region_{name}").alias(name) for name in metrics)
        )
        item_values = F.struct(
            *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
        is_resolved = F.col("found").isNotNull()
        null_sums = F.lit(None).cast(
            f"struct<{', '.join(f'{name}: long' for name in metrics)}>"
        )
        rows = rows.withColumn("found", null_sums)
        results = []
        for level in [*self.levels, ITEM_LEVEL]:
            rows = self._leave(rows, level)
            if self._is_small(level):
                rows = self._enter(rows, level, "left")
            else:
                results.append(rows.filter(is_resolved))
                rows = self._enter(rows.filter(~is_resolved), level)
            if level != ITEM_LEVEL:
                matched_sums = F.coalesce("found", F.when(all_match, region_sums))
                rows = rows.filter(is_resolved | may_match).withColumn(
                    "found", matched_sums
                )
                rows = rows.withColumn("region", F.when(~is_resolved, F.col("region")))
        results.append(
            rows.filter(is_resolved | item_match).withColumn(
                "found", F.coalesce("found", item_values)
            )
        )
        return reduce(DataFrame.union, (df.select(by, "found.*") for df in results))

    def _leave(self, rows: DataFrame, level: int) -> DataFrame:
        """Move each row's region to ``parent``, and materialise the rows if a shuffle follows."""
        # The generator makes Spark compile each level into a separate method. A single method for
        # all levels exceeds the JVM's JIT size limit and runs about ten times slower.
        parents = with_columns_evaluated_once(rows, parent=F.col("region")).drop(
            *self.regions.columns
        )
        return parents if self._is_small(level) else as_table(parents)

    def _enter(self, rows: DataFrame, level: int, how: JoinType = "inner") -> DataFrame:
        parent_level = min(
            (other for other in self.levels if other > level), default=level + 1
        )
        parent_key = (
            f"region >> {LEVEL_BITS * (parent_level - max(level, 1))} AS parent"
        )
        if level == ITEM_LEVEL:
            children = self.points.selectExpr("* EXCEPT (region)", parent_key)
        else:
            children = self.regions.filter(f"level = {level}").selectExpr(
                "* EXCEPT (level)", parent_key
            )
        if self._is_small(level):
            return rows.join(F.broadcast(children), "parent", how).drop("parent")
        return salted_join(rows, children, ["parent"], how).drop("parent")

    def _is_small(self, level: int) -> bool:
        """Return whether a level can be broadcast, deriving its size from the item count."""
        table = self.points if level == ITEM_LEVEL else self.regions
        row_count = (self.point_count >> LEVEL_BITS * level) + 1
        return fits_broadcast(
            table.sparkSession, row_count * 8 * (len(table.columns) + 1)
        )


def _top_level(point_count: int) -> int:
    """Return the lowest level with at most 16 regions."""
    return max(1, (max(point_count - 1, 1).bit_length() - 1) // LEVEL_BITS)
