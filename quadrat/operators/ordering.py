"""Ranking and row numbering without moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.columns import array_sql
from quadrat.workspace import materialise

# ``monotonically_increasing_id`` stores the partition id above this many bits of row number.
ROW_NUMBER_BITS = 33

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its total row count."""

    rows: DataFrame
    total: int


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], k: int, order_by: Order
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000)
    before the shuffle, so even a huge group shuffles only ``k`` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def number_rows(df: DataFrame, order_by: Order) -> NumberedRows:
    """Sort ``df`` globally and add a one-based ``position``.

    Only partition sizes are collected to the driver. End ``order_by`` with a unique column, so
    that a long run of equal values can be split across partitions.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(_slot >> {ROW_NUMBER_BITS})"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_sql = f"{array_sql(list(offsets), 'BIGINT')}[{partition_id_sql}]"
    position_sql = f"{offset_sql} + (_slot & {2**ROW_NUMBER_BITS - 1}) AS position"
    return NumberedRows(
        sorted_df.selectExpr("* EXCEPT (_slot)", position_sql),
        sum(partition_sizes.values()),
    )
