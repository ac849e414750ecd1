"""Detect duplicate records without shuffling the unique majority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.operators.skew import broadcast_or_salted_join, bounded_lookup_join
from quadrat.workspace import as_table

# Maximum rows in the Bloom filter of duplicate hashes, sized to fit the default broadcast limit.
SLOTS = 2**20


def with_duplicate_candidate_flag(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``may_recur``, which flags all duplicates on ``fields`` plus a few false positives.

    Costs one extra scan and shuffles only hashes. Uses a blocked Bloom filter: each duplicate hash
    sets three bits in its slot, and a row is flagged if all three of its bits are set.
    """
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
    )
    bloom_columns = {"_slot": F.pmod("_hash", F.lit(SLOTS)), "_bits": F.expr(mask_sql)}
    hashed = rows.withColumn("_hash", F.xxhash64(*fields))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").withColumns(bloom_columns)
    )
    bloom_filter = as_table(
        duplicate_hashes.groupBy("_slot").agg(F.bit_or("_bits").alias("_set"))
    )
    joined = bounded_lookup_join(
        hashed.withColumns(bloom_columns), bloom_filter, ["_slot"], SLOTS, "left"
    )
    return joined.select(*rows.columns, F.expr("(_set & _bits) <=> _bits AS may_recur"))


def with_canonical_id(rows: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Add ``kept_id``, the lowest id among the rows with equal ``fields``.

    The lookup table contains only duplicates. Joining on a struct makes the comparison null-safe.
    """
    keyed = rows.withColumn("_record", F.struct(*fields)).drop(*fields)
    groups = keyed.groupBy("_record").agg(
        F.min(id_col).alias("kept_id"), F.count("*").alias("n")
    )
    joined = broadcast_or_salted_join(
        keyed, as_table(groups.filter("n > 1").drop("n")), ["_record"], "left"
    )
    canonical_id = F.coalesce("kept_id", id_col).alias("kept_id")
    return joined.select("*", "_record.*").select(*rows.columns, canonical_id)
