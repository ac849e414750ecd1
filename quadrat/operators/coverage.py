"""Union area of overlapping rectangles, and the area covered more than once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.geometry import BOX_COLUMNS, Box, intersection
from quadrat.operators.skew import bounded_lookup_join, repartition_small_input
from quadrat.workspace import as_table

WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)
TILE_COLUMNS = ("tx", "ty")
CELL_COLUMNS = (*TILE_COLUMNS, *(f"cell_{name}" for name in BOX_COLUMNS))

# Sweep a vertical slab from bottom to top, with its pieces sorted by ``min_y``. ``top`` is the
# running maximum of ``max_y``, and ``second`` is the highest y reached by at least two pieces.
SWEEP_SQL = """aggregate(
    filter(pieces, p -> p.min_x <= west AND east <= p.max_x),
    named_struct('top', cell_min_y, 'second', cell_min_y, 'once', 0D, 'twice', 0D),
    (s, p) -> named_struct(
        'top', greatest(s.top, p.max_y),
        'second', greatest(s.second, least(s.top, p.max_y)),
        'once', s.once + greatest(p.max_y - greatest(p.min_y, s.top), 0D),
        'twice', s.twice + greatest(least(s.top, p.max_y) - greatest(p.min_y, s.second), 0D)))"""


def compute_coverage_by_degree(
    boxes: DataFrame, bounds: Sequence[float] = WORLD_BOUNDS, cell_pieces: int = 100
) -> DataFrame:
    """Compute the covered and overlapped area of each one-degree tile ``tx``, ``ty``.

    ``pieces`` counts the boxes clipped to the tile. ``covered`` is the area under at least one
    piece and ``overlapped`` the area under at least two. Only pieces with a positive area within
    ``bounds`` are included.

    Cells with more than ``cell_pieces`` distinct pieces are subdivided repeatedly, so no task
    sweeps an unbounded group. Where boxes overlap heavily, subdivision stops as soon as two of
    them cover an entire cell.
    """
    pieces = _clip_pieces(boxes.select(*BOX_COLUMNS), Box.from_corners(*bounds))
    for axis in "xy":
        tile_index_sql = (
            f"explode(sequence(floor(min_{axis}), ceil(max_{axis}) - 1)) AS t{axis}"
        )
        pieces = pieces.selectExpr("*", tile_index_sql).selectExpr(
            "*",
            f"double(t{axis}) AS cell_min_{axis}",
            f"t{axis} + 1D AS cell_max_{axis}",
        )
    pieces = _deduplicate_pieces(pieces.withColumn("copies", F.lit(1)))
    piece_counts = pieces.groupBy(*TILE_COLUMNS).agg(F.sum("copies").alias("pieces"))

    leaf_pieces = []
    while num_overfull := (
        overfull := as_table(_find_overfull_cells(pieces, cell_pieces))
    ).count():
        flagged = bounded_lookup_join(
            pieces, overfull, CELL_COLUMNS, num_overfull, "left"
        )
        leaf_pieces.append(
            flagged.filter(f"buried IS NULL OR {_fully_overlaps_cell_sql()}").select(
                pieces.columns
            )
        )
        pieces = _deduplicate_pieces(_split_cells(flagged.filter("NOT buried")))
    slab_areas = _sweep_cells(reduce(DataFrame.unionByName, leaf_pieces, pieces))
    area_sums = (F.sum(name).alias(name) for name in ("covered", "overlapped"))
    return piece_counts.join(
        slab_areas.groupBy(*TILE_COLUMNS).agg(*area_sums), list(TILE_COLUMNS)
    )


def _clip_pieces(pieces: DataFrame, clip_box: Box) -> DataFrame:
    clipped_bounds = dict(zip(BOX_COLUMNS, intersection(Box.of(), clip_box)))
    return pieces.withColumns(clipped_bounds).filter("min_x < max_x AND min_y < max_y")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Clip ``pieces`` to their cells and deduplicate them, summing ``copies``."""
    grouped = _clip_pieces(pieces, Box.of("cell_")).groupBy(*CELL_COLUMNS, *BOX_COLUMNS)
    return as_table(grouped.agg(F.sum("copies").alias("copies")))


def _fully_overlaps_cell_sql() -> str:
    return " AND ".join(
        ["copies > 1", *(f"{name} = cell_{name}" for name in BOX_COLUMNS)]
    )


def _find_overfull_cells(pieces: DataFrame, cell_pieces: int) -> DataFrame:
    """Return the cells with more than ``cell_pieces`` pieces.

    For each axis with enough interior edges to split on, include the range of those edges.
    """
    range_aggs = []
    for axis in "xy":
        edges = ", ".join(
            f"nullif({bound}_{axis}, cell_{bound}_{axis})" for bound in ("min", "max")
        )
        should_split = f"2 * count(coalesce({edges})) >= {cell_pieces}"
        range_aggs.append(
            F.expr(f"if({should_split}, min(least({edges})), NULL) AS from_{axis}")
        )
        range_aggs.append(
            F.expr(f"if({should_split}, max(greatest({edges})), NULL) AS to_{axis}")
        )
    cell_stats = pieces.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("n"),
        F.expr(f"bool_or({_fully_overlaps_cell_sql()}) AS buried"),
        *range_aggs,
    )
    return cell_stats.filter(F.col("n") > cell_pieces).drop("n")


def _split_cells(pieces: DataFrame) -> DataFrame:
    """Split each cell at 25%, 50% and 75% of the range of its interior edges."""
    for axis in "xy":
        splits = ", ".join(
            f"from_{axis} + (to_{axis} - from_{axis}) * {i / 4}D" for i in (1, 2, 3)
        )
        starts = f"array_compact(array(cell_min_{axis}, {splits}))"
        ends = f"array_compact(array({splits}, cell_max_{axis}))"
        bound_cols = f"(cell_min_{axis}, cell_max_{axis})"
        pieces = pieces.selectExpr(
            f"* EXCEPT {bound_cols}",
            f"inline(arrays_zip({starts}, {ends})) AS {bound_cols}",
        )
    return pieces


def _sweep_cells(pieces: DataFrame) -> DataFrame:
    """Split each cell into slabs at its pieces' x edges and compute each slab's coverage."""
    capped_copies_sql = (
        "array_repeat((min_y, max_y, min_x, max_x), int(least(copies, 2)))"
    )
    cells = (
        repartition_small_input(pieces, *CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr(f"sort_array(flatten(collect_list({capped_copies_sql}))) AS pieces")
        )
        .selectExpr("*", "sort_array(array_union(pieces.min_x, pieces.max_x)) AS sides")
    )
    slab_bounds_sql = (
        "arrays_zip(slice(sides, 1, size(sides) - 1), slice(sides, 2, size(sides)))"
    )
    return (
        cells.selectExpr("*", f"inline_outer({slab_bounds_sql}) AS (west, east)")
        .selectExpr(
            *TILE_COLUMNS, "east - west AS width", f"inline(array({SWEEP_SQL}))"
        )
        .selectExpr(
            *TILE_COLUMNS, "width * once AS covered", "width * twice AS overlapped"
        )
    )
