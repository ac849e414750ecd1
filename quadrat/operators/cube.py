"""Space-time cube with per-cell counts, their moments, and neighbourhood sums.

Count tables are sparse, with one row per non-empty cell. The statistics still cover every cell of
the cube, treating empty cells as zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.functions.clock import days_since
from quadrat.functions.columns import with_columns_evaluated_once
from quadrat.functions.grid import grid_index, pack_indices_sql
from quadrat.operators.skew import repartition_small_input

CELL_COLUMNS = ("cx", "cy", "cz")
BRICK_BITS = 5


class IndexRange(NamedTuple):
    """An inclusive range of cell indices."""

    first: int
    last: int

    @property
    def length(self) -> int:
        """The number of indices."""
        return self.last - self.first + 1

    def holds_sql(self, index: str) -> str:
        """Return a SQL predicate that checks whether ``index`` is in the range."""
        return f"({index} >= {self.first} AND {index} <= {self.last})"


@dataclass(frozen=True)
class Cube:
    """A study area and period, divided into grid cells.

    The default is the study cube of the hot-cell analysis: longitude -74.50 to -73.70 and
    latitude 40.50 to 40.90 in steps of 0.01 degrees, by day of month with months merged.
    """

    step: float = 0.01
    x: IndexRange = IndexRange(-7450, -7370)
    y: IndexRange = IndexRange(4050, 4090)
    z: IndexRange = IndexRange(1, 31)
    time_index: Callable[[Column], Column] = F.dayofmonth

    @property
    def size(self) -> int:
        """The number of cells."""
        return self.x.length * self.y.length * self.z.length

    @property
    def axes(self) -> dict[str, IndexRange]:
        """The range of each index column."""
        return dict(zip(CELL_COLUMNS, (self.x, self.y, self.z)))

    def by_date(self, start: date, end: date) -> Cube:
        """Return a copy with one time step per date from ``start`` (index 0) to ``end`` inclusive."""
        return replace(
            self,
            z=IndexRange(0, (end - start).days),
            time_index=partial(days_since, start),
        )

    def in_area(self) -> Column:
        """Return a predicate that checks whether ``cx``, ``cy`` is in the study area."""
        return F.expr(f"{self.x.holds_sql('cx')} AND {self.y.holds_sql('cy')}")

    def covers(self, x_col: str, y_col: str) -> Column:
        """Return a predicate that checks whether the coordinates are in the study area."""
        x_index = grid_index(x_col, self.step)
        y_index = grid_index(y_col, self.step)
        return x_index.between(self.x.first, self.x.last) & y_index.between(
            self.y.first, self.y.last
        )

    def with_place(self, points: DataFrame) -> DataFrame:
        """Add grid indices ``cx`` and ``cy`` to all points, even those outside the study area."""
        return points.withColumns(
            {"cx": grid_index("x", self.step), "cy": grid_index("y", self.step)}
        )

    def assign(self, events: DataFrame) -> DataFrame:
        """Assign events to cells by ``x``, ``y`` and ``ts``, dropping those outside the cube."""
        indexed = self.with_place(events).withColumn(
            "cz", self.time_index(F.col("ts")).cast("long")
        )
        return indexed.filter(self.in_area()).filter(self.z.holds_sql("cz"))

    def count(
        self, events: DataFrame, weight: str | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the events in each non-empty cell, or sum their ``weight``, as ``n``.

        If ``by`` is given, each group is aggregated into a separate cube.
        """
        total = F.count("*") if weight is None else F.sum(weight)
        return self.assign(events).groupBy(*by, *CELL_COLUMNS).agg(total.alias("n"))

    def cells(self, spark: SparkSession) -> DataFrame:
        """Generate one row for every cell of the cube."""
        return self.with_numbered_cell(spark.range(self.size), "id").drop("id")

    def with_numbered_cell(self, df: DataFrame, linear_index: str) -> DataFrame:
        """Add ``cx``, ``cy`` and ``cz``, decoded from the zero-based ``linear_index``."""
        return df.selectExpr(
            "*",
            f"{self.x.first} + {linear_index} DIV {self.y.length * self.z.length} AS cx",
            f"{self.y.first} + {linear_index} DIV {self.z.length} % {self.y.length} AS cy",
            f"{self.z.first} + {linear_index} % {self.z.length} AS cz",
        )

    def block_size(self) -> Column:
        """Return the size of a cell's 3 x 3 x 3 neighbourhood, clipped to the cube."""
        side_lengths = (
            f"(least({index} + 1, {bounds.last}) - greatest({index} - 1, {bounds.first}) + 1)"
            for index, bounds in self.axes.items()
        )
        return F.expr(f"int({' * '.join(side_lengths)})")


def compute_moments(counts: DataFrame, cube: Cube, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``cells``, ``occupied``, ``total``, ``sum_squares``, ``mean`` and population ``sd``.

    Squares are summed as decimals to avoid overflow and keep the result independent of row order.
    """
    sums = counts.groupBy(*by).agg(
        F.expr(f"bigint({cube.size}) AS cells"),
        F.expr("count(*) AS occupied"),
        F.expr("coalesce(sum(n), 0) AS total"),
        F.expr("double(coalesce(sum(CAST(n AS DECIMAL(19)) * n), 0)) AS sum_squares"),
    )
    return sums.selectExpr("*", "total / cells AS mean").selectExpr(
        "*", "sqrt(greatest(sum_squares / cells - mean * mean, 0)) AS sd"
    )


def with_moments(
    df: DataFrame, counts: DataFrame, cube: Cube, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``cells``, ``mean`` and ``sd`` of each row's cube."""
    moments = compute_moments(counts, cube, by).select(
        *by, F.struct("cells", "mean", "sd").alias("_cube")
    )
    joined = (
        df.join(moments, list(by)) if by else df.withColumn("_cube", moments.scalar())
    )
    return joined.select(*df.columns, "_cube.*")


def compute_block_sums(
    counts: DataFrame, cube: Cube, by: Sequence[str] = (), empty_cells_too: bool = False
) -> DataFrame:
    """Return each cell's ``n`` with the ``block_size`` and ``block_sum`` of its 3 x 3 x 3 block.

    The cube is partitioned into bricks of 32 x 32 x 32 cells, each with a one-cell halo replicated
    from adjacent bricks. This shuffles about 1.2 rows per cell instead of 27, and limits each
    partition key to 34 ** 3 counts. When a brick is ordered by linear cell index, a block is nine
    ranges of three consecutive indices, which sliding windows sum after a single sort.
    """
    if by and empty_cells_too:
        raise ValueError("Empty cells can only be listed for a single cube")
    padded_side = 2**BRICK_BITS + 2
    linear_index = F.expr(f"(cx * {padded_side}L + cy) * {padded_side} + cz")
    brick_window = Window.partitionBy(*by, "brick").orderBy(linear_index)
    offsets = [
        (x * padded_side + y) * padded_side for x, y in product((-1, 0, 1), repeat=2)
    ]
    range_sums = {
        f"run_{i}": F.sum("n").over(brick_window.rangeBetween(offset - 1, offset + 1))
        for i, offset in enumerate(offsets)
    }

    brick_key = pack_indices_sql(
        *(f"shiftright({index}, {BRICK_BITS})" for index in CELL_COLUMNS)
    )
    replicated = _explode_to_bricks(counts, by)
    n = F.col("n")
    is_centre = f"brick = {brick_key}"
    if empty_cells_too:
        centres = cube.cells(counts.sparkSession).selectExpr(
            *CELL_COLUMNS, "0L AS n", f"{brick_key} AS brick", "true AS is_centre"
        )
        replicated = replicated.unionByName(centres, allowMissingColumns=True)
        n = F.sum("n").over(brick_window.rangeBetween(0, 0))
        is_centre = "is_centre"

    # Repartition before applying the windows to keep the linear indices out of the shuffle.
    sums = (
        replicated.repartition(*by, "brick")
        .withColumns({"n": n, **range_sums})
        .filter(is_centre)
    )
    has_sum = F.coalesce(*range_sums).isNotNull()
    return with_columns_evaluated_once(sums, block_size=cube.block_size()).select(
        *by,
        *CELL_COLUMNS,
        F.when(has_sum, F.zeroifnull("n")).alias("n"),
        "block_size",
        F.when(has_sum, sum(map(F.zeroifnull, range_sums))).alias("block_sum"),
    )


def _explode_to_bricks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replicate each count to every ``brick`` it lies in or borders, dropping null group keys."""
    exploded = counts.select(*by, *CELL_COLUMNS, "n")
    for name in by:
        exploded = exploded.filter(F.col(name).isNotNull())
    for index in CELL_COLUMNS:
        bounds = (f"shiftright({index} + {offset}, {BRICK_BITS})" for offset in (-1, 1))
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({', '.join(bounds)})) AS brick_{index}"
        )
    brick_key = pack_indices_sql(*(f"brick_{index}" for index in CELL_COLUMNS))
    return exploded.selectExpr(*by, *CELL_COLUMNS, "n", f"{brick_key} AS brick")


def build_time_series(counts: DataFrame, cube: Cube) -> DataFrame:
    """Build a zero-filled time ``series`` of counts for each location ``cx``, ``cy``."""
    time_steps_sql = f"sequence({cube.z.first}L, {cube.z.last}L)"
    series_sql = (
        f"transform({time_steps_sql}, z -> coalesce(try_element_at(by_time, z), 0))"
    )
    return (
        repartition_small_input(counts, "cx", "cy")
        .groupBy("cx", "cy")
        .agg(F.expr("map_from_entries(collect_list(struct(cz, n))) AS by_time"))
        .selectExpr("cx", "cy", f"{series_sql} AS series")
    )
