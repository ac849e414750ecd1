"""Spatial joins between shapes and points, returning matched pairs or counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import Point, distance
from quadrat.operators.box_grid import CELL_KEY, ENTRY_COLUMNS, BoxGrid
from quadrat.operators.regions import Regions
from quadrat.operators.shapes import Circles, Rectangles, Shapes, distinct_locations
from quadrat.operators.skew import (
    HotKeys,
    bounded_lookup_join,
    fits_broadcast,
    find_hot_keys,
    is_broadcastable,
    salted_join,
    repartition_small_input,
)
from quadrat.workspace import as_table, materialise

# A cell is dense if it has at least this many points and at least this many shapes.
CROWD_SIZE = 1000


class SpatialJoin:
    """A grid-indexed join between shapes and the points they contain."""

    def __init__(self, shapes: Shapes, points: DataFrame) -> None:
        self.shapes = shapes
        self.points = points
        self.grid = BoxGrid.fit(shapes.rows)

    @classmethod
    def in_rectangles(
        cls, boxes: DataFrame, points: DataFrame, strict: bool = False
    ) -> SpatialJoin:
        """Join rectangles to the points inside them; ``strict`` excludes the boundary."""
        return cls(Rectangles.of(boxes, strict), points.select("point_id", "x", "y"))

    @classmethod
    def within(cls, centres: DataFrame, points: DataFrame, limit: float) -> SpatialJoin:
        """Join ``centres``, whose ids become ``shape_id``, to the points at most ``limit`` away."""
        return cls(Circles.around(centres, limit), points.select("point_id", "x", "y"))

    def pairs(self, downsample_factor: int = 1) -> DataFrame:
        """Return one row per matching shape and point, with the columns of both.

        Pairs are sampled at a rate of ``1 / downsample_factor`` without computing the full join.
        """
        return (
            self._all_pairs
            if downsample_factor == 1
            else self._pairs_of(self.points, downsample_factor)
        )

    def counts(self) -> DataFrame:
        """Return ``shape_id`` and the point count ``n`` for each non-empty shape."""
        return self._partial_counts().groupBy("shape_id").agg(F.sum("n").alias("n"))

    def total(self) -> int:
        """Return the total number of matching pairs."""
        return self._partial_counts().agg(F.sum("n")).collect()[0][0] or 0

    def split_off_crowds(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the pairs for points in sparse cells, and the points in dense cells (or ``None``).

        Sparse cells yield few pairs relative to the input size. Pairs in dense cells grow
        quadratically, so callers that only need counts or connectivity should handle them separately.
        """
        if self.grid.box_count < CROWD_SIZE or self.hot_cells.crowd < CROWD_SIZE:
            return self.pairs(), None
        is_dense = F.expr(
            f"in_crowd OR least(_hot.left_rows, _hot.right_rows) >= {CROWD_SIZE}"
        )
        flagged = self.points.withColumn("in_crowd", F.lit(False))
        for cell_key_sql in self.grid.point_keys_sql():
            with_cell_stats = self.hot_cells.mark(
                flagged, F.xxhash64(F.expr(cell_key_sql))
            )
            flagged = with_cell_stats.withColumn(
                "in_crowd", is_dense.eqNullSafe(True)
            ).drop("_hot")
        flagged = as_table(flagged)
        sparse_points, dense_points = (
            flagged.filter(f"in_crowd = {flag}") for flag in (False, True)
        )
        return self._pairs_of(sparse_points.drop("in_crowd")), dense_points.drop(
            "in_crowd"
        )

    def _partial_counts(self) -> DataFrame:
        """Return partial counts per shape, counting dense cells by region rather than by pair."""
        pairs, dense_points = self.split_off_crowds()
        unit_counts = pairs.selectExpr("shape_id", "1L AS n")
        return (
            unit_counts
            if dense_points is None
            else unit_counts.union(Regions.build(dense_points).counts(self.shapes))
        )

    @cached_property
    def hot_cells(self) -> HotKeys:
        """The grid cells with too many candidate pairs for one task."""
        return find_hot_keys(
            self.grid.locate(self.points), self.grid.entries(), CELL_KEY
        )

    @cached_property
    def _all_pairs(self) -> DataFrame:
        return self._pairs_of(self.points)

    @cached_property
    def _has_few_points(self) -> bool:
        return is_broadcastable(self.grid.locate(self.points))

    def _pairs_of(self, points: DataFrame, num_buckets: int = 1) -> DataFrame:
        """Return the matching pairs for some or all of this join's points."""
        matches = self._candidates(points, num_buckets).filter(
            self.shapes.holds(Point.of())
        )
        return matches.drop(*ENTRY_COLUMNS)

    def _candidates(self, points: DataFrame, num_buckets: int) -> DataFrame:
        """Join on grid cell, broadcasting a side known to be small or else salting the hot cells."""

        def index_points(rows: DataFrame) -> DataFrame:
            return _with_random_bucket(self.grid.locate(rows), "point_id", num_buckets)

        def index_boxes(boxes: DataFrame) -> DataFrame:
            return _with_random_bucket(
                replace(self.grid, boxes=boxes).entries(), "shape_id", num_buckets
            )

        boxes = self.grid.boxes
        if fits_broadcast(points.sparkSession, self.grid.entry_bytes):
            return index_points(repartition_small_input(points, "point_id")).join(
                F.broadcast(index_boxes(boxes)), "cell"
            )
        entries = index_boxes(repartition_small_input(boxes, "shape_id"))
        if self._has_few_points:
            return entries.join(F.broadcast(index_points(points)), "cell")
        hot_keys = self.hot_cells if num_buckets == 1 else None
        return salted_join(index_points(points), entries, CELL_KEY, hot=hot_keys)


def _with_random_bucket(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Split each cell into hash buckets, so two of its rows join with probability ``1 / num_buckets``."""
    if num_buckets == 1:
        return rows
    bucket_sql = f"pmod(xxhash64('{key}', {key}, cell), {num_buckets})"
    return rows.withColumn("cell", F.expr(f"xxhash64(cell, {bucket_sql})"))


def range_join(boxes: DataFrame, points: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``shape_id`` and ``point_id`` for each rectangle and point inside it."""
    return (
        SpatialJoin.in_rectangles(boxes, points, strict)
        .pairs()
        .select("shape_id", "point_id")
    )


def distance_join(left: DataFrame, right: DataFrame, limit: float) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance`` for point pairs at most ``limit`` apart."""
    return pairs_with_distance(SpatialJoin.within(left, right, limit))


def pairs_with_distance(join: SpatialJoin, *extra_columns: str) -> DataFrame:
    """Return a circle join's pairs as ``left_id``, ``right_id``, ``distance`` and ``extra_columns``."""
    dist = distance(join.shapes.centre, Point.of())
    pairs = join.pairs().select("shape_id", "point_id", dist, *extra_columns)
    return pairs.toDF("left_id", "right_id", "distance", *extra_columns)


def summarize_within_radius(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Return the count ``n`` and ``mean_distance`` of the points within each site's ``radius``.

    The mean needs every distance, so sites and points are deduplicated before the join and each
    distance is weighted by the number of points at that location.
    """
    join_keys = ["x", "y", "radius"]
    sites = sites.select("point_id", *join_keys)
    distinct_sites = materialise(distinct_locations(sites, "radius").drop("copies"))
    circles = Circles.around(distinct_sites, "radius")
    join = SpatialJoin(circles, materialise(distinct_locations(points)))
    dist = distance(circles.centre, Point.of())
    site_stats = (
        join.pairs()
        .groupBy("shape_id")
        .agg(F.sum("copies"), F.sum(dist * F.col("copies")) / F.sum("copies"))
        .toDF("point_id", "n", "mean_distance")
        .join(distinct_sites, "point_id")
        .drop("point_id")
    )
    summary = bounded_lookup_join(
        sites, site_stats, join_keys, join.grid.box_count, "left"
    )
    return summary.selectExpr("point_id", "coalesce(n, 0) AS n", "mean_distance")


def count_within_radii(
    centres: DataFrame, points: DataFrame, radii: dict[str, float]
) -> DataFrame:
    """Count the points within each radius of each centre, with one column per named radius.

    Points are aggregated map-side, so only the totals are shuffled.
    """
    circles = Circles.around(centres, max(radii.values()))
    dist = distance(circles.centre, Point.of())
    counts = (
        BoxGrid.fit(circles.rows, fine=True)
        .candidates(points.select("x", "y"))
        .filter(circles.holds(Point.of()))
        .groupBy(F.col("shape_id").alias("point_id"))
        .agg(
            *(F.count_if(dist <= radius).alias(name) for name, radius in radii.items())
        )
    )
    return (
        centres.select("point_id")
        .join(counts, "point_id", "left")
        .fillna(0, list(radii))
    )


def count_pairs_within_radii(points: DataFrame, radii: Sequence[float]) -> list[int]:
    """Count the ordered point pairs within each radius, including self-pairs."""
    join = SpatialJoin.within(points, points, max(radii))
    pairs, dense_points = join.split_off_crowds()
    distances = pairs.select(distance(join.shapes.centre, Point.of()).alias("distance"))
    totals = distances.selectExpr(
        *(f"count_if(distance <= {radius!r}D)" for radius in radii)
    )
    counts = list(totals.collect()[0])
    if dense_points is not None:
        circles = Circles.around(
            points.withColumn("ring", F.explode(F.lit(list(radii)))), "ring"
        )
        dense_counts = dict(
            Regions.build(dense_points).counts(circles, by="radius").collect()
        )
        counts = [
            count + dense_counts.get(radius, 0) for count, radius in zip(counts, radii)
        ]
    return counts
