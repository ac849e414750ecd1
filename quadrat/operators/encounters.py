"""Spatiotemporal distance self-join that returns a neighbour count per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.clock import to_epoch_seconds
from quadrat.functions.geometry import (
    BOX_COLUMNS,
    Box,
    Point,
    distance,
    bounding_box_agg,
    max_box_distance,
    min_box_distance,
    pad_radius,
)
from quadrat.functions.grid import (
    MIN_CELL_SIZE,
    clamp_sql,
    pack_indices_sql,
    with_curve_key,
)
from quadrat.operators.skew import bounded_lookup_join, find_hot_keys, salted_join
from quadrat.workspace import as_table

CELL = ("cell_x", "cell_y", "cell_t")
BY_CELL = ("cell", "stretch")
BY_PLACE = (*BY_CELL, "x", "y")
HOST_COLUMNS = (*BOX_COLUMNS, "first", "last", "running", "members")

# A location or cell is hot within a time bucket if a sample at this rate contains at least this
# many of its events. These settings only affect performance.
BUSY_SAMPLE = 0.03
BUSY_SAMPLE_HITS = 5


def count_space_time_neighbours(
    events: DataFrame, key: str, radius: float, seconds: int
) -> DataFrame:
    """For each ``key``, count the other events within ``radius`` and ``seconds`` as ``neighbours``.

    In dense areas, nearby events are pre-aggregated into groups with cumulative counts over time.
    A group entirely within an event's radius is counted with two lookups; only groups crossing the
    boundary are exploded. An event with n nearby events needs about n ** (2/3) comparisons, and
    just one for a group at a single location, such as a station.
    """

    def running_count_sql(second: str) -> str:
        offset = f"int(least({second}, last) - first)"
        return f"if({second} < first, 0, coalesce(running[{offset}], 1))"

    window_count = f"{running_count_sql(f'second + {seconds}')} - {running_count_sql(f'second - {seconds + 1}')}"
    is_within_radius = distance(Point.of(), Point.of("near_x", "near_y")) <= radius
    is_neighbour = is_within_radius & F.expr(f"abs(second - near_second) <= {seconds}")
    return (
        candidates(events, key, radius, seconds)
        .filter("in_reach")
        .selectExpr("*", "inline_outer(rim) AS (near_x, near_y, near_second)")
        .groupBy("cell", key)
        .agg(
            (
                F.sum(F.coalesce(is_neighbour.cast("long"), F.expr(window_count))) - 1
            ).alias("neighbours")
        )
        .select(key, "neighbours")
    )


def candidates(
    events: DataFrame, key: str, radius: float, seconds: int, cell_size_factor: int = 4
) -> DataFrame:
    """Join each event to the single events and groups replicated to its space-time cell.

    ``in_reach`` is false if the whole group is outside the radius. ``rim`` holds the group's
    members if it is partly outside. ``cell_size_factor`` only affects performance: at 4 a group is
    replicated to about 3 cells; at 2 it is replicated to 8 but joins to a third as many events.
    """
    cell_size = cell_size_factor * max(radius, MIN_CELL_SIZE)
    bucket_seconds = cell_size_factor * max(seconds, 1)
    margin = f"{pad_radius(radius)!r}D"

    def grid_index_sql(coordinate: str) -> str:
        return f"floor({clamp_sql(coordinate)} / {cell_size!r}D)"

    def time_bucket_sql(second: str) -> str:
        return f"floor(({second}) / {bucket_seconds})"

    def explode_to_cells(groups: DataFrame) -> DataFrame:
        for cell_col, low, high in (
            (
                "cell_x",
                grid_index_sql(f"min_x - {margin}"),
                grid_index_sql(f"max_x + {margin}"),
            ),
            (
                "cell_y",
                grid_index_sql(f"min_y - {margin}"),
                grid_index_sql(f"max_y + {margin}"),
            ),
            (
                "cell_t",
                time_bucket_sql(f"first - {seconds}"),
                time_bucket_sql(f"last + {seconds}"),
            ),
        ):
            groups = groups.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS {cell_col}"
            )
        return groups.withColumn("cell", F.expr(pack_indices_sql(*CELL))).drop(*CELL)

    cell_key = pack_indices_sql(
        grid_index_sql("x"), grid_index_sql("y"), time_bucket_sql("second")
    )
    events_table = as_table(
        events.select(key, "x", "y", to_epoch_seconds("ts").alias("second"))
    )
    query_events = events_table.selectExpr("*", f"{cell_key} AS cell")
    indexed_events = query_events.drop(key).withColumn(
        "stretch", F.expr(time_bucket_sql("second"))
    )
    # Reuse one materialised sample to detect hot locations, hot cells and skewed join keys.
    sample = as_table(indexed_events.sample(BUSY_SAMPLE, seed=0))
    groups, sampled_groups = _build_event_groups(indexed_events, sample)
    hot_keys = find_hot_keys(
        _upsample_cells(sample),
        _upsample_cells(explode_to_cells(sampled_groups)),
        ["cell"],
    )

    event_box, group_box = Point.of().box, Box.of()
    return salted_join(
        query_events, explode_to_cells(groups), ["cell"], hot=hot_keys
    ).withColumns(
        {
            "in_reach": min_box_distance(event_box, group_box) <= radius,
            "rim": F.when(
                max_box_distance(event_box, group_box) > radius, F.col("members")
            ),
        }
    )


class _HotGroups:
    """Lookup table of the groups with at least ``BUSY_SAMPLE_HITS`` rows in a sample.

    ``count`` is the number of such groups, and ``hits_col`` names their sample count column.
    """

    def __init__(self, sample: DataFrame, by: Sequence[str], hits_col: str) -> None:
        group_counts = sample.groupBy(*by).agg(F.count("*").alias(hits_col))
        self.by, self.hits = by, hits_col
        self.table = as_table(group_counts.filter(F.col(hits_col) >= BUSY_SAMPLE_HITS))
        self.count = self.table.count()

    def mark(self, events: DataFrame) -> DataFrame:
        """Add the sample count of each event's group, or null if the group is not hot."""
        if not self.count:
            return events.withColumn(self.hits, F.lit(None).cast("long"))
        return bounded_lookup_join(events, self.table, self.by, self.count, "left")


def _build_event_groups(
    events: DataFrame, sample: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate events into groups with a bounding box and a time range ``first`` to ``last``.

    A group is a hot location, a chunk of a hot cell's events along a space-filling curve, or a
    single event. Returns all groups, and a sample of them at the same rate as ``sample``.
    """
    hot_locations = _HotGroups(sample, BY_PLACE, "place_hits")
    sample = hot_locations.mark(sample)
    hot_cells = _HotGroups(sample.filter("place_hits IS NULL"), BY_CELL, "cell_hits")
    hot_events, groups = _split_hot_events(hot_cells.mark(hot_locations.mark(events)))
    _, sampled_groups = _split_hot_events(hot_cells.mark(sample))
    if hot_locations.count or hot_cells.count:
        hot_events = as_table(hot_events)

    aggregates = []
    if hot_locations.count:
        aggregates.append(
            _aggregate_event_groups(
                hot_events.filter("place_hits IS NOT NULL"), BY_PLACE, listed=False
            )
        )
    if hot_cells.count:
        hot_cell_events = hot_events.filter("place_hits IS NULL").drop("place_hits")
        sorted_events = with_curve_key(hot_cell_events).orderBy(
            *BY_CELL, "curve_key", "x", "y", "second"
        )
        chunk_id = F.expr(
            f"monotonically_increasing_id() DIV ceil(cbrt(cell_hits / {BUSY_SAMPLE}))"
        )
        chunked_events = as_table(sorted_events.withColumn("part", chunk_id))
        aggregates.append(
            _aggregate_event_groups(chunked_events, [*BY_CELL, "part"], listed=True)
        )
    for aggregate in aggregates:
        groups = groups.union(aggregate)
        sampled_groups = sampled_groups.union(aggregate.sample(BUSY_SAMPLE, seed=0))
    return groups, sampled_groups


def _split_hot_events(flagged_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the events in hot locations or cells, and a singleton group for each other event."""
    is_cold = F.expr("place_hits IS NULL AND cell_hits IS NULL")
    singletons = flagged_events.filter(is_cold).selectExpr(
        *"xyxy",
        "second",
        "second",
        "CAST(NULL AS ARRAY<INT>)",
        "CAST(NULL AS ARRAY<STRUCT<x: DOUBLE, y: DOUBLE, second: BIGINT>>)",
    )
    return flagged_events.filter(~is_cold), singletons.toDF(*HOST_COLUMNS)


def _upsample_cells(sample: DataFrame) -> DataFrame:
    """Repeat each sampled row's ``cell`` by the inverse of the sampling rate."""
    return sample.select(
        F.explode(F.array_repeat("cell", round(1 / BUSY_SAMPLE))).alias("cell")
    )


def _aggregate_event_groups(
    events: DataFrame, by: Sequence[str], listed: bool
) -> DataFrame:
    """Return one row per group, with its cumulative event count for each second in ``running``."""
    time_window = Window.partitionBy(*by).orderBy("second")
    gap_seconds = F.coalesce(
        F.lead("second").over(time_window) - F.col("second"), F.lit(1)
    )
    running_count = F.sum("n").over(time_window).cast("int")
    members = F.expr(f"collect_list((x, y, second)) FILTER (WHERE {listed}) AS members")
    return as_table(
        events.groupBy(*by, "second")
        .agg(
            F.count("*").alias("n"), *bounding_box_agg(Point.of().box).named(), members
        )
        .withColumn("run", F.array_repeat(running_count, gap_seconds.cast("int")))
        .groupBy(*by)
        .agg(
            *bounding_box_agg(Box.of()).named(),
            F.expr("min(second) AS first"),
            F.expr("max(second) AS last"),
            F.expr(
                "flatten(sort_array(collect_list(struct(second, run))).run) AS running"
            ),
            F.expr("flatten(collect_list(members)) AS members"),
        )
        .select(*HOST_COLUMNS)
    )
