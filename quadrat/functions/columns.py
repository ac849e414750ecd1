"""Small helpers for building columns and SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str | float
"""A column, a column name or a numeric literal."""


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a column, treating strings as column names and constants as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def array_sql(values: Sequence, element_type: str) -> str:
    """Build SQL for a constant numeric array that is a single plan node regardless of length."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<{element_type}>')"


def is_finite_sql(*exprs: str) -> str:
    """Build a SQL predicate that all expressions are finite. Spark sorts NaN above infinity."""
    return " AND ".join(f"abs({expr}) < double('Infinity')" for expr in exprs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often downstream filters use them.

    Spark inlines a projected expression into every predicate that references it, but a generator
    acts as an optimisation barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
