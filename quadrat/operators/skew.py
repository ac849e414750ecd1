"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from quadrat.workspace import as_table

BROADCAST_SETTING = "spark.quadrat.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Below this input size per core, Spark creates too few tasks to use all cores.
NARROW_BYTES_PER_CORE = 8 * 2**20

# A key is hot if its pair count, estimated from a sample, exceeds the target for one salt bucket.
# A side missing from the sample counts as one sampled row, so one-sided skew is detected too.
SAMPLE_ONE_IN = 50
PAIRS_PER_PIECE = 2_000_000
PIECES_PER_PARTITION = 8

JoinType = Literal["inner", "left"]


class HotKeys(NamedTuple):
    """Hot join keys, as a ``table`` of key hashes and estimated row counts on each side.

    ``keys`` is the number of hot keys, ``rows`` and ``pairs`` are totals across them, and
    ``crowd`` is the largest row count that any key reaches on both sides.
    """

    table: DataFrame
    keys: int
    rows: float
    pairs: float
    crowd: float

    def mark(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Add ``_hot``, a struct of ``left_rows`` and ``right_rows`` for hot keys, otherwise null.

        Falls back to a shuffle join if the table is too large to broadcast. Heavy hitters that
        would overload a task are broadcast-joined first; they cannot outnumber the shuffle
        partitions.
        """
        spark = rows.sparkSession
        hashed = rows.withColumn("_key_hash", key_hash)
        if fits_broadcast(spark, self.keys * 2 * _fixed_bytes(2)):
            return hashed.join(F.broadcast(self.table), "_key_hash", "left").drop(
                "_key_hash"
            )
        is_heavy_hitter = F.expr(
            "_hot.left_rows + _hot.right_rows"
        ) >= self.rows / _num_shuffle_partitions(spark)
        shuffle_key = F.when(F.isnull("_giant"), F.col("_key_hash")).otherwise(
            _lot(rows)
        )
        return (
            hashed.join(
                F.broadcast(self.table.filter(is_heavy_hitter)), "_key_hash", "left"
            )
            .withColumnRenamed("_hot", "_giant")
            .withColumn("_key_hash", shuffle_key)
            .join(self.table.filter(~is_heavy_hitter), "_key_hash", "left")
            .select(*rows.columns, F.coalesce("_giant", "_hot").alias("_hot"))
        )


def row_bytes(rows: DataFrame) -> Column:
    """Return an upper bound on each row's size in bytes in Spark's row format."""
    return _record_bytes([(F.col(field.name), field.dataType) for field in rows.schema])


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` to measure their total size in bytes."""
    return rows.agg(F.sum(row_bytes(rows))).collect()[0][0] or 0


def fits_broadcast(spark: SparkSession, size: float) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast, scanning only if Spark's size estimate fits."""
    spark = rows.sparkSession
    estimate_fits = fits_broadcast(spark, _estimate_size_bytes(rows))
    return estimate_fits and fits_broadcast(spark, measure_size_bytes(rows))


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before a step with high fan-out.

    Spark sizes tasks by their input, so it would run such a step in a single task. Large inputs
    already have enough partitions and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *keys) if _is_small_input(rows, cores) else rows


def rebalance_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition so that each key is written to one file, or several if the key is hot."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if _is_small_input(rows, cores=1):
        return rows.repartition(cores, *keys)
    return rows.hint("rebalance", *keys)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    lookup_bytes: float | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is known to fit, and ``salted_join`` otherwise.

    ``lookup_bytes`` is an upper bound on the lookup's size; if omitted, the size is measured.
    """
    size = measure_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if fits_broadcast(rows.sparkSession, size):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def bounded_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: JoinType = "inner",
) -> DataFrame:
    """Run ``broadcast_or_salted_join`` with a fixed-width lookup of at most ``max_rows`` rows."""
    return broadcast_or_salted_join(
        rows, lookup, keys, how, max_rows * _fixed_bytes(len(lookup.columns))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their row pairs across tasks.

    On each side, a hot key's rows are split by salt. Each row is replicated once per salt value of
    the other side, so every pair is still produced exactly once. Unless the ``hot`` keys are
    provided, detecting them costs one extra scan of both inputs.
    """
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    hot = find_hot_keys(left, right, keys) if hot is None else hot
    if not hot.keys:
        return left.join(right.hint("merge"), list(keys), how)

    max_buckets = PIECES_PER_PARTITION * _num_shuffle_partitions(left.sparkSession)
    target_buckets = f"ceil(_hot.left_rows * _hot.right_rows / {PAIRS_PER_PIECE})"
    num_buckets = f"least(coalesce({target_buckets}, 1), {max_buckets})"
    optimal_right_salts = f"least(ceil(sqrt({num_buckets} * _hot.right_rows / _hot.left_rows)), {num_buckets})"
    salt_counts = {"_right_salt": optimal_right_salts if how == "inner" else "1L"}
    salt_counts["_left_salt"] = f"ceil({num_buckets} / {salt_counts['_right_salt']})"

    def add_salts(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return hot.mark(rows.withColumn("_lot", _lot(rows)), F.xxhash64(*keys)).select(
            *rows.columns,
            F.expr(f"pmod(_lot, {salt_counts[salt_col]}) AS {salt_col}"),
            F.expr(
                f"explode(sequence(0L, {salt_counts[other_salt_col]} - 1)) AS {other_salt_col}"
            ),
        )

    salted_left = add_salts(left, "_left_salt", "_right_salt")
    salted_right = add_salts(right, "_right_salt", "_left_salt")
    return salted_left.join(
        salted_right.hint("merge"), [*keys, *salt_counts], how
    ).drop(*salt_counts)


def find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample both sides to find the join keys that produce too many pairs for one task."""

    def sample_key_hashes(rows: DataFrame, is_left: bool, seed: int) -> DataFrame:
        hashes = rows.select(
            F.xxhash64(*keys).alias("_key_hash"), F.lit(is_left).alias("is_left")
        )
        return hashes.sample(1 / SAMPLE_ONE_IN, seed)

    table = as_table(
        sample_key_hashes(left, True, seed=1)
        .unionByName(sample_key_hashes(right, False, seed=2**30))
        .groupBy("_key_hash")
        .agg(
            F.expr(f"greatest(count_if(is_left), 1) * {SAMPLE_ONE_IN}D AS left_rows"),
            F.expr(
                f"greatest(count_if(NOT is_left), 1) * {SAMPLE_ONE_IN}D AS right_rows"
            ),
        )
        .filter(f"left_rows * right_rows > {PAIRS_PER_PIECE}")
        .selectExpr("_key_hash", "struct(left_rows, right_rows) AS _hot")
    )
    totals = table.select("_hot.*").selectExpr(
        "count(*)",
        "sum(left_rows + right_rows)",
        "sum(left_rows * right_rows)",
        "max(least(left_rows, right_rows))",
    )
    return HotKeys(table, *(total or 0 for total in totals.collect()[0]))


def _lot(rows: DataFrame) -> Column:
    """Hash each row with its partition id, so duplicates across partitions get different salts.

    Unlike a random salt, the hash stays the same when a failed task is retried.
    """
    return F.xxhash64(F.spark_partition_id(), *rows.columns)


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_small_input(rows: DataFrame, cores: int) -> bool:
    return _estimate_size_bytes(rows) < cores * NARROW_BYTES_PER_CORE


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fixed_bytes(columns: int) -> int:
    """Return the fixed-width size of a row: 8 bytes per column plus the null bitmap."""
    return 8 * (columns + 1 + columns // 64)


def _record_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    fixed_size = _fixed_bytes(len(fields))
    variable_sizes = (_variable_bytes(value, data_type) for value, data_type in fields)
    return sum(
        (size for size in variable_sizes if size is not None),
        F.lit(fixed_size).cast("long"),
    )


def _variable_bytes(value: Column, kind: DataType) -> Column | None:
    """Return the bytes a value needs beyond its slot in the row, or None for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        size = F.octet_length(value) + 8
    elif isinstance(kind, StructType):
        size = _record_bytes([(value[field.name], field.dataType) for field in kind])
    elif isinstance(kind, ArrayType):
        size = F.aggregate(
            value,
            F.lit(8).cast("long"),
            lambda acc, element: acc + _record_bytes([(element, kind.elementType)]),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _variable_bytes(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(kind, DecimalType):
        size = F.lit(16)
    else:
        return None
    return F.coalesce(size, F.lit(0))
