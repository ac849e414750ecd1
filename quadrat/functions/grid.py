"""Grid cell indexing, and Hilbert curve keys for sorting points by spatial locality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import ColumnLike, array_sql, as_column

# Coordinates beyond this limit are clamped to the outermost cells of the join grid, so every cell
# index fits in a long when the cell size is at least MIN_CELL_SIZE.
COORDINATE_LIMIT = 1e9
MIN_CELL_SIZE = 1e-6
PACKED_BITS = 21

CURVE_HALF_SIDE = 1024.0
CURVE_BITS = 30
BITS_PER_LOOKUP = 3


def grid_index(coordinate: ColumnLike, step: Column | float) -> Column:
    """Return a coordinate's cell index. Uses double division, so 40.51 at step 0.01 gives 4050."""
    return F.floor(as_column(coordinate) / step)


def explode_to_neighbour_cells(
    df: DataFrame, index_cols: Sequence[str], radius: int | str
) -> DataFrame:
    """Replicate each row to every cell within ``radius`` steps along each of ``index_cols``."""
    for index_col in index_cols:
        neighbours_sql = (
            f"explode(sequence({index_col} - ({radius}), {index_col} + ({radius})))"
        )
        df = df.withColumn(index_col, F.expr(neighbours_sql))
    return df


def clamp_sql(coordinate: str, limit: float = COORDINATE_LIMIT) -> str:
    """Build SQL that clamps a coordinate to ``-limit..limit``, preserving the order of points.

    Null becomes ``-limit``.
    """
    return f"least(greatest({coordinate}, {-limit!r}D), {limit!r}D)"


def pack_indices_sql(*indices: str) -> str:
    """Build SQL that packs the low bits of up to three indices into a single long.

    Spark sorts and hashes one long several times faster than separate columns. Keys collide only
    for cells that are over two million cells apart.
    """
    mask = 2**PACKED_BITS - 1
    parts = (
        f"shiftleft(bigint({index}) & {mask}, {PACKED_BITS * position})"
        for position, index in enumerate(reversed(indices))
    )
    return f"({' | '.join(parts)})"


def with_curve_key(points_df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``curve_key``, the Hilbert curve index of the SQL expressions ``x`` and ``y``.

    The resolution is about 20 cm for coordinates in degrees. The key is only used for ordering, so
    collisions between points outside the curve's extent do not affect correctness.
    """
    scale = (2**CURVE_BITS - 1) / (2 * CURVE_HALF_SIDE)
    mask = 2**BITS_PER_LOOKUP - 1
    step_bits = 2 * BITS_PER_LOOKUP

    def quantise_sql(coordinate: str) -> str:
        offset = f"{clamp_sql(coordinate, CURVE_HALF_SIDE)} + {CURVE_HALF_SIDE}D"
        return f"floor(({offset}) * {scale}D)"

    # The two lowest bits of the key store the curve's orientation between lookups.
    keyed_df = points_df.selectExpr(
        "*", f"{quantise_sql(x)} AS _i", f"{quantise_sql(y)} AS _j", "0L AS curve_key"
    )
    for shift in reversed(range(0, CURVE_BITS, BITS_PER_LOOKUP)):
        subcell = f"(((_i >> {shift}) & {mask}) << {BITS_PER_LOOKUP}) | ((_j >> {shift}) & {mask})"
        entry = (
            f"{_curve_table_sql()}[int(((curve_key & 3) << {step_bits}) | {subcell})]"
        )
        keyed_df = keyed_df.withColumn(
            "curve_key", F.expr(f"((curve_key >> 2) << {step_bits + 2}) | {entry}")
        )
    return keyed_df.withColumn("curve_key", F.shiftright("curve_key", 2)).drop(
        "_i", "_j"
    )


@cache
def _curve_table_sql() -> str:
    """Build a SQL lookup table from (orientation, subcell) to (Hilbert index, next orientation)."""
    indices = range(2**BITS_PER_LOOKUP)
    entries = [
        _curve_step(state, i, j) for state in range(4) for i in indices for j in indices
    ]
    return array_sql(entries, "INT")


def _curve_step(orientation: int, i: int, j: int) -> int:
    mirrored, transposed = divmod(orientation, 2)
    hilbert_index = 0
    for bit in reversed(range(BITS_PER_LOOKUP)):
        x_bit = (i >> bit & 1) ^ mirrored
        y_bit = (j >> bit & 1) ^ mirrored
        if transposed:
            x_bit, y_bit = y_bit, x_bit
        hilbert_index = 4 * hilbert_index + (3 * x_bit ^ y_bit)
        if not y_bit:
            transposed ^= 1
            mirrored ^= x_bit
    return 4 * hilbert_index + 2 * mirrored + transposed
