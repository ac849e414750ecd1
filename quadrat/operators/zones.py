"""Spatial joins and aggregations of trips by zone (boundary-inclusive rectangles that may overlap).

The zone table is usually small enough to broadcast, so trips are joined map-side and only partial
aggregates are shuffled. Larger zone tables fall back to a shuffle join with the same results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions import geometry
from quadrat.functions.geometry import BOX_COLUMNS, Box, Point
from quadrat.functions.grid import grid_index
from quadrat.operators.box_grid import CELL_KEY, EXACT_CELL_COLUMNS, BoxGrid
from quadrat.operators.cube import CELL_COLUMNS, Cube
from quadrat.operators.hot_cells import significant_cells
from quadrat.operators.ordering import number_rows, top_k_per_group
from quadrat.operators.skew import (
    broadcast_or_salted_join,
    bounded_lookup_join,
    measure_size_bytes,
)
from quadrat.workspace import materialise

SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000


class Zones:
    """A materialised zone table that can be reused across spatial joins with point DataFrames."""

    def __init__(self, rectangles: DataFrame) -> None:
        self.rows = materialise(rectangles.withColumnRenamed("shape_id", "zone_id"))

    @cached_property
    def grid(self) -> BoxGrid:
        """The spatial grid index over the zones."""
        return BoxGrid.fit(self.rows.select("zone_id", *BOX_COLUMNS), fine=True)

    def holding(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing zone, with ``zone_id`` added."""
        return _join_containing_zones(self.grid, points)

    def count(
        self, points: DataFrame, *by: str, overall_too: bool = False
    ) -> DataFrame:
        """Count points as ``n``, grouped by zone and the ``by`` columns. Empty groups are omitted.

        With ``overall_too``, the same scan also counts all points under a null ``zone_id``.
        """
        grid = self._grid_with_plane() if overall_too else self.grid
        matches = _join_containing_zones(grid, points.select("x", "y", *by))
        return matches.groupBy("zone_id", *by).agg(F.count("*").alias("n"))

    def with_totals(self, totals: DataFrame) -> DataFrame:
        """Left join the zones to ``totals``, filling missing totals with zero."""
        return self.rows.join(totals, "zone_id", "left").fillna(0, totals.columns)

    def _grid_with_plane(self) -> BoxGrid:
        unbounded_zone = self.rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), *Box.from_corners(-math.inf, -math.inf, math.inf, math.inf)
        )
        return BoxGrid.fit(
            self.rows.select("zone_id", *BOX_COLUMNS).union(unbounded_zone), fine=True
        )


def hot_zones(zones: Zones, pickups: DataFrame) -> DataFrame:
    """Return the pickup count ``n`` per non-empty ``rect_text`` and its ``position`` in byte order.

    Counts are grouped by ``rect_text``, so a text that appears twice has its pickups counted twice.
    """
    counts_by_text = (
        zones.count(pickups)
        .join(zones.rows, "zone_id")
        .groupBy("rect_text")
        .agg(F.sum("n").alias("n"))
    )
    numbered = number_rows(counts_by_text, ["rect_text"]).rows
    return numbered.selectExpr("int(position) AS position", "rect_text", "n")


def compute_densities(zones: Zones, pickups: DataFrame) -> DataFrame:
    """Compute each zone's pickup count ``n``, ``area``, ``density`` and ``share`` of all pickups."""
    counts = materialise(zones.count(pickups, overall_too=True))
    total = counts.filter("zone_id IS NULL").select("n").scalar()
    return (
        zones.with_totals(counts)
        .select("zone_id", "n", geometry.area(Box.of()).alias("area"))
        .withColumns(
            {"density": F.try_divide("n", "area"), "share": F.try_divide("n", total)}
        )
    )


def daily_top_k(zones: Zones, pickups: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones by pickups per date, with the prior day's count ``previous_n``."""
    daily_counts = zones.count(
        pickups.withColumn("pickup_date", F.to_date("ts")), "pickup_date"
    )
    zone_window = Window.partitionBy("zone_id").orderBy(F.unix_date("pickup_date"))
    previous_day = zone_window.rangeBetween(-1, -1)
    with_previous = daily_counts.withColumn(
        "previous_n", F.coalesce(F.sum("n").over(previous_day), F.lit(0))
    )
    ranked = top_k_per_group(
        with_previous, ["pickup_date"], k, [F.desc("n"), "zone_id"]
    )
    return ranked.select("pickup_date", "rank", "zone_id", "n", "previous_n")


def with_smallest_zone(
    zones: Zones, df: DataFrame, locations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add the ID of the smallest containing zone for each named pair of coordinate columns.

    Ties are broken by the lowest ID. Each grid cell has an array of candidate zones sorted by
    area, so a row takes the first match without being exploded or re-aggregated.
    """
    candidates = materialise(_candidate_zones_by_area(zones))
    candidate_bytes = measure_size_bytes(candidates)
    for output_col, (x, y) in locations.items():
        point = Point.of(x, y)
        containing_zones = F.filter(
            "zones",
            lambda zone: geometry.contains(Box(*(zone[c] for c in BOX_COLUMNS)), point),
        )
        assigned = df.withColumn(output_col, F.lit(None))
        for layer in range(len(zones.grid.layers)):
            indexed = zones.grid.locate(assigned, layer, x, y)
            assigned = broadcast_or_salted_join(
                indexed, candidates, CELL_KEY, "left", candidate_bytes
            ).select(
                *df.columns,
                F.least(output_col, F.get(containing_zones, 0)).alias(output_col),
            )
        df = assigned.withColumn(output_col, F.col(output_col).zone_id)
    return df


def compute_flows(zones: Zones, rides: DataFrame) -> DataFrame:
    """Compute the ride count ``n`` and ``mean_distance`` per ``from_zone_id`` and ``to_zone_id``."""
    with_origin = zones.holding(
        rides.select("x", "y", "to_x", "to_y", _trip_distance().alias("length"))
    )
    with_destination = zones.holding(
        with_origin.selectExpr(
            "zone_id AS from_zone_id", "to_x AS x", "to_y AS y", "length"
        )
    )
    return with_destination.groupBy(
        "from_zone_id", F.col("zone_id").alias("to_zone_id")
    ).agg(F.count("*").alias("n"), F.avg("length").alias("mean_distance"))


def hot_cell_overlay(zones: Zones, pickups: DataFrame, cube: Cube) -> DataFrame:
    """Count each zone's ``pickups`` in the cube, its ``hot_pickups`` and their ``hot_cells``."""
    cell_counts = materialise(
        zones.count(cube.assign(pickups), *CELL_COLUMNS, overall_too=True)
    )
    overall_counts = cell_counts.filter("zone_id IS NULL").drop("zone_id")
    hot_cells = significant_cells(overall_counts, cube).selectExpr(
        *CELL_COLUMNS, "true AS hot"
    )
    totals = (
        bounded_lookup_join(cell_counts, hot_cells, CELL_COLUMNS, cube.size, "left")
        .groupBy("zone_id")
        .agg(
            F.expr("sum(n) AS pickups"),
            F.expr("sum(if(hot, n, 0)) AS hot_pickups"),
            F.expr("count(hot) AS hot_cells"),
        )
    )
    return zones.with_totals(totals).select(*totals.columns)


def estimate_destinations(
    zones: Zones, rides: DataFrame, block_size: float = 0.001
) -> DataFrame:
    """Count rides from each zone and estimate distinct destination blocks (0.8% standard error)."""
    block_hash = F.xxhash64(
        grid_index("to_x", block_size), grid_index("to_y", block_size)
    )
    return (
        zones.holding(rides.select("x", "y", block_hash.alias("block")))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(F.hll_sketch_agg("block", SKETCH_BITS)).alias(
                "destinations"
            ),
        )
    )


def estimate_length_quantiles(
    zones: Zones, rides: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count rides from each zone and estimate the named length quantiles (0.1% max rank error)."""
    percentiles = F.percentile_approx(
        "length", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        zones.holding(rides.select("x", "y", _trip_distance().alias("length")))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _join_containing_zones(grid: BoxGrid, points: DataFrame) -> DataFrame:
    in_zone = geometry.contains(Box.of(), Point.of())
    return grid.candidates(points).filter(in_zone).drop(*BOX_COLUMNS)


def _trip_distance() -> Column:
    return geometry.distance(Point.of(), Point.of("to_x", "to_y"))


def _candidate_zones_by_area(zones: Zones) -> DataFrame:
    """Collect each cell's distinct ``zones`` by area, pruning any larger than one that covers it."""
    entries = zones.grid.entries().withColumn("area", geometry.area(Box.of()))
    covered_cells = (
        entries.filter(zones.grid.fills_cell_sql())
        .groupBy(*EXACT_CELL_COLUMNS)
        .agg(F.min("area").alias("filler_area"))
    )
    return (
        broadcast_or_salted_join(
            entries, covered_cells, EXACT_CELL_COLUMNS, "left", zones.grid.entry_bytes
        )
        .filter("filler_area IS NULL OR area <= filler_area")
        .groupBy(*CELL_KEY, "area", *BOX_COLUMNS)
        .agg(F.min("zone_id").alias("zone_id"))
        .groupBy(*CELL_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("area", "zone_id", *BOX_COLUMNS))
            ).alias("zones")
        )
    )
