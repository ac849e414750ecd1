"""Parse coordinates and timestamps into typed columns. Invalid text yields null, never an error.

* A number must be finite; leading and trailing spaces are allowed.
* A point is ``x,y`` and a rectangle is ``x1,y1,x2,y2`` (any two opposite corners). Trailing fields
  are ignored.
* A trip location is parsed as a point after stripping all parentheses.
* A timestamp must match ``yyyy-MM-dd HH:mm:ss`` exactly (24-hour clock, no time zone).

The rules are written as SQL strings so that the DataFrame readers and SQL functions can share them.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import with_columns_evaluated_once

TIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"
NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def number_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a finite double.

    Modulo infinity leaves finite values unchanged and returns NaN otherwise, which validates the
    value without parsing the text twice.
    """
    return f"nanvl(try_cast({text} AS DOUBLE) % double('Infinity'), NULL)"


def field_sql(text: str, position: int) -> str:
    """Build SQL that extracts a comma-separated field (0-based), or an empty string if missing."""
    if position == 0:
        return f"substring_index({text}, ',', 1)"
    padded = f"concat({text}, '{',' * position}')"
    return f"substring_index(substring_index({padded}, ',', {position + 1}), ',', -1)"


def without_parentheses_sql(text: str) -> str:
    """Build SQL that strips all parentheses from ``text``."""
    return f"replace(replace({text}, '('), ')')"


def time_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a TIMESTAMP_NTZ."""
    return f"CASE WHEN {text} RLIKE r'{TIME_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def with_point(
    rows: DataFrame, text: str, x: str = "x", y: str = "y", offset: int = 0
) -> DataFrame:
    """Add coordinates parsed from the SQL expression ``text``, starting at field ``offset``."""
    return _with_numeric_fields(rows, text, [x, y], offset)


def with_location(rows: DataFrame, text: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add coordinates parsed from a trip location such as ``(-73.98,40.75)``."""
    return with_point(rows, without_parentheses_sql(text), x, y)


def with_rectangle(rows: DataFrame, text: str, offset: int = 0) -> DataFrame:
    """Add ``min_x``, ``min_y``, ``max_x`` and ``max_y``, parsed from any two opposite corners."""
    corners_df = _with_numeric_fields(rows, text, ["_x1", "_y1", "_x2", "_y2"], offset)
    return corners_df.selectExpr(
        "* EXCEPT (_x1, _y1, _x2, _y2)",
        "least(_x1, _x2) AS min_x",
        "least(_y1, _y2) AS min_y",
        "greatest(_x1, _x2) AS max_x",
        "greatest(_y1, _y2) AS max_y",
    )


def with_time(rows: DataFrame, text: str, name: str = "ts") -> DataFrame:
    """Add a timestamp column parsed from the SQL expression ``text``."""
    return with_columns_evaluated_once(rows, **{name: F.expr(time_sql(text))})


def parse_number(text: str) -> float:
    """Parse a job parameter as a finite number."""
    if not NUMBER_PATTERN.fullmatch(text) or not math.isfinite(float(text)):
        raise ValueError(f"Expected a finite number but got {text!r}")
    return float(text)


def parse_numbers(text: str, count: int) -> list[float]:
    """Parse the first ``count`` comma-separated numbers in a job parameter."""
    fields = text.split(",")
    if len(fields) < count:
        raise ValueError(f"Expected {count} comma-separated numbers but got {text!r}")
    return [parse_number(field) for field in fields[:count]]


def _with_numeric_fields(
    rows: DataFrame, text: str, names: list[str], offset: int
) -> DataFrame:
    """Parse consecutive fields into numeric columns, setting all to null if any is invalid."""
    split_df = rows.selectExpr(
        "*", f"split({text}, ',', {offset + len(names) + 1}) AS _fields"
    )
    parsed = {
        name: F.expr(number_sql(f"get(_fields, {position})"))
        for position, name in enumerate(names, start=offset)
    }
    all_valid = " AND ".join(f"{name} IS NOT NULL" for name in names)
    validated = {
        name: F.expr(f"CASE WHEN {all_valid} THEN {name} END") for name in names
    }
    return (
        with_columns_evaluated_once(split_df, **parsed)
        .drop("_fields")
        .withColumns(validated)
    )
