"""Geometry functions for Spark SQL.

These are SQL UDFs, so Spark inlines them and no Python runs per row. They take raw strings. Null or
invalid input yields null, which matches nothing in a filter or join.

=========================================  ======================================================
``ST_Contains(rect, point)``               whether the point is in the rectangle or on its edge
``ST_Distance(point, point)``              Euclidean distance
``ST_Within(point, point, d)``             whether that distance is at most ``d``
``strip_parens(text)``                     the text without parentheses
``cell_x(location)``, ``cell_y(location)`` indices of a trip location in the space-time cube
``cell_z(time)``, ``day_of_year(time)``    day of month, or day of year, of a trip timestamp
``in_cube(six bounds, x, y, z)``           whether the indices are within the bounds; never null
``triangle_area(x1, y1, x2, y2, x3, y3)``  area of a triangle
``rect_cells(rect)``, ``point_cells(p)``   arrays of join keys for ``ST_Contains``
``circle_cells(p, d)``                     array of join keys for ``ST_Within``
``point_cell(p, d)``                       single join key for the other side of that join
=========================================  ======================================================

A join on ``ST_Contains`` alone tests every pair. Explode ``rect_cells`` and ``point_cells`` and add
them as equi-join keys: a rectangle shares exactly one ``cell`` with each point it contains. If the
rectangle's cell is flagged ``inside``, the predicate can be skipped. Likewise, ``circle_cells``
contains the ``point_cell`` of each point within ``d`` exactly once, provided both sides use the
same ``d``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quadrat.functions.columns import is_finite_sql
from quadrat.functions.grid import MIN_CELL_SIZE, clamp_sql, pack_indices_sql
from quadrat.functions.parsing import (
    field_sql,
    number_sql,
    time_sql,
    without_parentheses_sql,
)

# Join keys use three fixed grid levels. A rectangle uses the finest level at which it spans at most
# KEY_SPAN cells per axis; coordinates beyond KEY_LIMIT are clamped to the outermost cells.
KEY_CELL_SIZES = (2.0**-8, 2.0**-2, 2.0**4)
KEY_SPAN = 64
KEY_LIMIT = KEY_CELL_SIZES[-1] * KEY_SPAN / 2
KEY_AXIS_BITS = 24


def register_functions(spark: SparkSession, cell_step: float = 0.01) -> None:
    """Register the SQL functions in this session. No built-in function is shadowed."""
    definitions = (
        _build_geometry_functions()
        | _build_cube_functions(cell_step)
        | _build_join_key_functions()
    )
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _build_geometry_functions() -> dict[str, str]:
    """Build the geometry function definitions.

    Each reference to a coordinate parses it again, so the formulas keep references to a minimum.
    """
    x1, y1, x2, y2 = _numeric_fields_sql("rect", 4)
    x, y = _numeric_fields_sql("point", 2)
    other_x, other_y = _numeric_fields_sql("other", 2)
    triangle_params = [f"{axis}{vertex}" for vertex in "123" for axis in "xy"]

    def between_sql(value: str, a: str, b: str) -> str:
        return f"int(sign({value} - {a}) * sign({value} - {b}) <= 0)"

    distance = f"sqrt(pow({x} - {other_x}, 2) + pow({y} - {other_y}, 2))"
    return {
        "ST_Contains(rect STRING, point STRING) RETURNS BOOLEAN": (
            f"{between_sql(x, x1, x2)} + {between_sql(y, y1, y2)} = 2"
        ),
        "ST_Distance(point STRING, other STRING) RETURNS DOUBLE": distance,
        "ST_Within(point STRING, other STRING, d DOUBLE) RETURNS BOOLEAN": f"{distance} <= d",
        "strip_parens(text STRING) RETURNS STRING": without_parentheses_sql("text"),
        f"triangle_area({' DOUBLE, '.join(triangle_params)} DOUBLE) RETURNS DOUBLE": (
            f"CASE WHEN {is_finite_sql(*triangle_params)} "
            "THEN abs(0.5D * (x1 * (y2 - y3) + x2 * (y3 - y1) + x3 * (y1 - y2))) END"
        ),
    }


def _build_cube_functions(cell_step: float) -> dict[str, str]:
    x, y = _numeric_fields_sql(without_parentheses_sql("location"), 2)
    bounds = ", ".join(
        f"{bound}_{axis} DOUBLE" for axis in "xyz" for bound in ("min", "max")
    )
    in_bounds = " AND ".join(
        f"min_{axis} <= {axis} AND {axis} <= max_{axis}" for axis in "xyz"
    )

    def index_sql(coordinate: str, other: str) -> str:
        return f"CASE WHEN {other} IS NOT NULL THEN floor({coordinate} / {cell_step!r}D) END"

    return {
        "cell_x(location STRING) RETURNS BIGINT": index_sql(x, y),
        "cell_y(location STRING) RETURNS BIGINT": index_sql(y, x),
        "cell_z(clock STRING) RETURNS BIGINT": f"dayofmonth({time_sql('clock')})",
        "day_of_year(clock STRING) RETURNS BIGINT": f"dayofyear({time_sql('clock')})",
        f"in_cube({bounds}, x DOUBLE, y DOUBLE, z DOUBLE) RETURNS BOOLEAN": (
            f"coalesce({in_bounds}, false)"
        ),
    }


def _build_join_key_functions() -> dict[str, str]:
    def bind_coords(text: str, count: int, body: str) -> str:
        """Parse the coordinates in ``text`` once and bind them to the array ``v`` in ``body``."""
        coords = f"array({', '.join(_numeric_fields_sql(text, count))})"
        return f"transform(array({coords}), v -> if(exists(v, n -> n IS NULL), NULL, {body}))[0]"

    def index_sql(position: int, level: int) -> str:
        return f"floor({clamp_sql(f'v[{position}]', KEY_LIMIT)} / {KEY_CELL_SIZES[level]!r}D)"

    def key_sql(i: str, j: str, level: int) -> str:
        return f"((({i} << {KEY_AXIS_BITS}) + {j}) * {len(KEY_CELL_SIZES)} + {level})"

    def rect_cells_sql(level: int) -> str:
        i1, j1, i2, j2 = (index_sql(position, level) for position in range(4))
        is_interior = f"(i - {i1}) * (i - {i2}) < 0 AND (j - {j1}) * (j - {j2}) < 0"
        cell = (
            f"named_struct('cell', {key_sql('i', 'j', level)}, 'inside', {is_interior})"
        )
        column_cells = f"transform(sequence({j1}, {j2}), j -> {cell})"
        return (
            f"WHEN greatest(abs({i1} - {i2}), abs({j1} - {j2})) <= {KEY_SPAN} "
            f"THEN flatten(transform(sequence({i1}, {i2}), i -> {column_cells}))"
        )

    def offset_key_sql(dx: int | str, dy: int | str) -> str:
        """Build the distance join key for the cell at offset ``(dx, dy)`` from the point's cell.

        The cell size exceeds ``d`` by more than any rounding error, so points within ``d`` fall in
        the same or adjacent cells.
        """
        cell_size = f"(greatest(d, {MIN_CELL_SIZE!r}D) * 1.001D)"
        i, j = (f"floor({clamp_sql(f'v[{axis}] / {cell_size}')})" for axis in (0, 1))
        return pack_indices_sql(f"{i} + {dx}", f"{j} + {dy}")

    neighbours = (
        f"transform(sequence(0, 8), k -> {offset_key_sql('k DIV 3 - 1', 'k % 3 - 1')})"
    )
    levels = range(len(KEY_CELL_SIZES))
    point_cells = ", ".join(
        key_sql(index_sql(0, level), index_sql(1, level), level) for level in levels
    )
    return {
        "rect_cells(rect STRING) RETURNS ARRAY<STRUCT<cell: BIGINT, inside: BOOLEAN>>": bind_coords(
            "rect", 4, f"CASE {' '.join(map(rect_cells_sql, levels))} END"
        ),
        "point_cells(point STRING) RETURNS ARRAY<BIGINT>": bind_coords(
            "point", 2, f"array({point_cells})"
        ),
        "circle_cells(point STRING, d DOUBLE) RETURNS ARRAY<BIGINT>": bind_coords(
            "point", 2, neighbours
        ),
        "point_cell(point STRING, d DOUBLE) RETURNS BIGINT": bind_coords(
            "point", 2, offset_key_sql(0, 0)
        ),
    }


def _numeric_fields_sql(text: str, count: int) -> list[str]:
    return [number_sql(field_sql(text, position)) for position in range(count)]
