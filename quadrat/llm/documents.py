"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.operators.skew import broadcast_or_salted_join
from quadrat.workspace import as_table

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def hash128(content: Column) -> Column:
    """Return the 128-bit MD5 hash of ``content`` as 16 bytes."""
    return F.unhex(F.md5(content))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> Column:
    """Return a null-safe document join key, which matches even when ``doc_id`` is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_row_key(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``attributes``, which must have one row per ``row_key``.

    ``attributes`` grows with the corpus, so this is always a sort-merge join. There is no key skew.
    """
    key = make_temp_column_name()
    attributes = as_table(attributes).withColumnRenamed("row_key", key)
    keyed_docs = docs.withColumn(key, row_key()).drop(
        *(name for name in attributes.columns if name != key)
    )
    return keyed_docs.join(attributes.hint("merge"), key, how).drop(key)


def select_unique_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose row key is in ``keys``, which must be distinct.

    Duplicates are dropped map-side before the only shuffle of the texts. The join reuses that
    shuffle only if the key types on both sides match exactly, including field nullability.
    """
    key = make_temp_column_name()
    selected_keys = keys.select(F.col("row_key").alias(key))
    keyed_docs = docs.withColumn(
        key, row_key().cast(selected_keys.schema[key].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key])
        .join(selected_keys.hint("merge"), key)
        .drop(key)
    )


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` rows, roughly equal per non-null label.

    Sampling is based on a hash of ``doc_id``, so it is independent of partitioning. The added
    ``weight`` column is the number of input rows each sampled row represents.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    label_counts = as_table(
        labelled.groupBy(label_col).agg(F.count("*").alias("_size"))
    )
    quota = max_rows / max(label_counts.count(), 1)
    sample_rank = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53 * F.col("_size")
    candidates = broadcast_or_salted_join(labelled, label_counts, [label_col]).filter(
        sample_rank < quota
    )
    sample = candidates.orderBy(sample_rank, *df.columns).limit(max_rows)
    return sample.withColumn(
        "weight", F.greatest(F.col("_size") / quota, F.lit(1.0))
    ).drop("_size")
