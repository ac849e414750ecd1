"""A multi-layer grid index that turns point-in-box lookups into an equi-join on grid cells.

Each box is indexed under the cells it intersects, and each point joins on its own cell. Boxes of
very different sizes use separate layers with matching cell sizes, so a box that spans the map
produces only a few hundred entries, while small boxes still get small cells. Each box belongs to
one layer and each point to one cell per layer, so the join produces no duplicate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quadrat.functions.grid import MIN_CELL_SIZE, clamp_sql, pack_indices_sql
from quadrat.operators.skew import broadcast_or_salted_join, row_bytes

# Keys of distant cells can collide, so the join key is only used to find candidates. Pruning a box
# requires the exact cell columns.
CELL_KEY = ("cell",)
EXACT_CELL_COLUMNS = ("layer", "cell_x", "cell_y")
CELL_KEY_BYTES = 8
ENTRY_COLUMNS = ("home_layer", "layer", "cell_x", "cell_y", "cell")

# When assigning a size class, a thin box's effective side is at least its length divided by this.
MAX_ELONGATION = 64

# Each size class spans a factor of sqrt(2). A layer holds boxes from 1/8 to 16 times its cell size;
# smaller boxes get a separate layer only if they make up at least COMMON_SHARE of all boxes.
CLASSES_BELOW = 6
CLASSES_ABOVE = 7
COMMON_SHARE = 0.05

# A fine grid divides its cell size by FINE_DIVISOR, provided its entries still fit in FINE_BYTES.
FINE_DIVISOR = 4
FINE_BYTES = 4 * 2**20


class GridLayer(NamedTuple):
    """A uniform grid for boxes up to a maximum size class."""

    cell_size: float
    largest_class: int


@dataclass(frozen=True)
class BoxGrid:
    """Grid layers fitted to a table of boxes, with an upper bound on the index size in bytes."""

    boxes: DataFrame
    layers: tuple[GridLayer, ...]
    box_count: int
    entry_bytes: float

    @classmethod
    def fit(cls, boxes: DataFrame, fine: bool = False) -> BoxGrid:
        """Fit a grid in one scan of ``boxes``, collecting a row per size class (about 100 at most).

        Use ``fine`` when points far outnumber boxes. If the index stays small enough, it uses
        smaller cells to reduce the number of false-positive candidates per point.
        """
        class_stats = sorted(
            _with_size_class(boxes)
            .groupBy("size_class")
            .agg(
                F.expr("count(*) AS boxes"),
                F.expr("sum(_width * _height) AS area"),
                F.expr("sum(_width + _height) AS sides"),
                F.max(row_bytes(boxes)).alias("row_bytes"),
            )
            .collect()
        )
        box_count = sum(row.boxes for row in class_stats)
        layers = tuple(_choose_layers(class_stats, box_count)) or (GridLayer(1.0, 0),)
        fine_layers = tuple(
            GridLayer(size / FINE_DIVISOR, max_class) for size, max_class in layers
        )
        if (
            fine
            and sum(_estimate_entry_bytes(row, fine_layers) for row in class_stats)
            <= FINE_BYTES
        ):
            layers = fine_layers
        return cls(
            boxes,
            layers,
            box_count,
            sum(_estimate_entry_bytes(row, layers) for row in class_stats),
        )

    def entries(self, coarser_layers_too: bool = False) -> DataFrame:
        """Explode each box to its cells on its ``home_layer``, and optionally on coarser layers."""
        home_layer_sql = " + ".join(
            f"int(size_class > {layer.largest_class})" for layer in self.layers
        )
        layer_sql = "home_layer"
        if coarser_layers_too:
            layer_sql = f"explode(sequence(home_layer, {len(self.layers) - 1}))"
        entries = (
            _with_size_class(self.boxes)
            .selectExpr(
                "* EXCEPT (_width, _height, size_class)",
                f"{home_layer_sql} AS home_layer",
            )
            .selectExpr("*", f"{layer_sql} AS layer")
        )
        for axis in "xy":
            cells_sql = f"sequence({self.cell_sql(f'min_{axis}')}, {self.cell_sql(f'max_{axis}')})"
            entries = entries.selectExpr("*", f"explode({cells_sql}) AS cell_{axis}")
        return entries.selectExpr(
            "*", f"{pack_indices_sql('layer', 'cell_x', 'cell_y')} AS cell"
        )

    def locate(
        self, points: DataFrame, layer: int | None = None, x: str = "x", y: str = "y"
    ) -> DataFrame:
        """Add each point's ``cell`` key on ``layer``, or emit one row per layer if it is None."""
        keys = self.point_keys_sql(x, y)
        selected_keys = keys if layer is None else [keys[layer]]
        return points.selectExpr(
            "*", f"explode(array({', '.join(selected_keys)})) AS cell"
        )

    def candidates(
        self, points: DataFrame, entries: DataFrame | None = None
    ) -> DataFrame:
        """Join each point to the boxes indexed in its cell; the caller applies the exact predicate.

        ``entries`` may be a subset of this grid's entries.
        """
        entries = self.entries() if entries is None else entries
        return self.join(self.locate(points), entries).drop(*ENTRY_COLUMNS)

    def join(self, keyed_df: DataFrame, entries: DataFrame) -> DataFrame:
        """Join ``keyed_df`` to all or a subset of this grid's entries on the cell key."""
        return broadcast_or_salted_join(
            keyed_df, entries, CELL_KEY, lookup_bytes=self.entry_bytes
        )

    def outermost_entries(self) -> DataFrame:
        """Return the entries, keeping a single covering box for each cell that a box fully covers.

        That box contains every point and intersects every box in the cell. Where boxes overlap
        heavily, nearly all cells are covered, so coverage and connectivity queries skip the rest.
        """
        entries = self.entries()
        covering_boxes = (
            entries.filter(self.fills_cell_sql())
            .groupBy(*EXACT_CELL_COLUMNS)
            .agg(F.min("shape_id").alias("filler_id"))
        )
        joined = broadcast_or_salted_join(
            entries, covering_boxes, EXACT_CELL_COLUMNS, "left", self.entry_bytes
        )
        return joined.filter("filler_id IS NULL OR filler_id = shape_id").drop(
            "filler_id"
        )

    def cell_sql(self, coordinate: str, layer: int | str = "layer") -> str:
        """Return SQL for a coordinate's cell index on a layer (monotonically non-decreasing)."""
        cell_sizes = ", ".join(f"{size!r}D" for size, _ in self.layers)
        return f"floor({clamp_sql(coordinate)} / array({cell_sizes})[{layer}])"

    def point_keys_sql(self, x: str = "x", y: str = "y") -> list[str]:
        """Return SQL for a point's cell key on each layer."""
        return [
            pack_indices_sql(
                str(layer), self.cell_sql(x, layer), self.cell_sql(y, layer)
            )
            for layer in range(len(self.layers))
        ]

    def fills_cell_sql(self) -> str:
        """Return a SQL predicate for entries whose box extends beyond the cell on all sides."""
        return " AND ".join(
            f"{self.cell_sql(f'min_{axis}')} < cell_{axis} "
            f"AND cell_{axis} < {self.cell_sql(f'max_{axis}')}"
            for axis in "xy"
        )


def _with_size_class(boxes: DataFrame) -> DataFrame:
    """Add ``size_class``, based on the square root of a box's area, or its length if very thin."""

    def span_sql(axis: str) -> str:
        bounds = (clamp_sql(f"{bound}_{axis}") for bound in ("max", "min"))
        return " - ".join(bounds)

    side_sql = (
        f"greatest(sqrt(_width * _height), (_width + _height) / {MAX_ELONGATION}, "
        f"{MIN_CELL_SIZE!r}D)"
    )
    sized_boxes = boxes.selectExpr(
        "*", f"{span_sql('x')} AS _width", f"{span_sql('y')} AS _height"
    )
    return sized_boxes.selectExpr("*", f"floor(2 * log2({side_sql})) AS size_class")


def _choose_layers(class_stats: list[Row], box_count: int) -> list[GridLayer]:
    """Return layers, finest first: one for the median box, recursing on out-of-range classes."""
    if not class_stats:
        return []
    cumulative = list(accumulate(row.boxes for row in class_stats))
    median = next(
        row.size_class
        for row, count in zip(class_stats, cumulative)
        if 2 * count >= cumulative[-1]
    )
    smaller = [row for row in class_stats if row.size_class < median - CLASSES_BELOW]
    larger = [row for row in class_stats if row.size_class > median + CLASSES_ABOVE]
    if sum(row.boxes for row in smaller) < COMMON_SHARE * box_count:
        smaller = []
    layer = GridLayer(2 ** (median / 2), class_stats[-len(larger) - 1].size_class)
    return [
        *_choose_layers(smaller, box_count),
        layer,
        *_choose_layers(larger, box_count),
    ]


def _estimate_entry_bytes(stats: Row, layers: tuple[GridLayer, ...]) -> float:
    """Return an upper bound on the entry bytes for one size class.

    A box intersects at most ``(w / size + 2) * (h / size + 2)`` cells.
    """
    size = next(
        layer.cell_size for layer in layers if stats.size_class <= layer.largest_class
    )
    max_cells = stats.area / size**2 + 2 * stats.sides / size + 4 * stats.boxes
    return max_cells * (stats.row_bytes + CELL_KEY_BYTES)
