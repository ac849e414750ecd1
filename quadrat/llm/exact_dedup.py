"""Exact deduplication by content hash, verified with a byte-for-byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.llm.documents import (
    join_on_row_key,
    hash128,
    select_unique_docs,
    row_key,
    text_or_empty,
)
from quadrat.operators.skew import broadcast_or_salted_join, salted_join
from quadrat.workspace import as_table

# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

ContentHash = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = hash128
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null text is
    treated as empty. Each duplicate group keeps its smallest ``doc_id``, and a null id is kept only
    if the group has no other id. Repeated rows are each counted and get the same result. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.

    The initial aggregation uses only hashes. Texts that share a hash are then re-read and compared
    in full, so a ``content_hash`` collision cannot merge different texts. Partial aggregation
    before shuffles and salted joins handle skew from arbitrarily large duplicate groups.
    """
    return _assign_duplicate_groups(docs, content_hash).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per ``find_exact_duplicates`` group."""
    retained = _assign_duplicate_groups(docs, hash128).filter("kept")
    retained_keys = retained.groupBy("keep_id", "text_sha256").agg(
        F.min("row_key").alias("row_key")
    )
    return select_unique_docs(docs, retained_keys)


def _assign_duplicate_groups(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    texts = docs.select("doc_id", "text")
    content = (
        F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("content")
    )
    digests = as_table(
        texts.select(row_key(), content).select(
            "row_key",
            content_hash(F.col("content")).alias("hash"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )
    duplicate_hashes = as_table(
        digests.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = broadcast_or_salted_join(
        digests.select("row_key", "hash"), duplicate_hashes, ["hash"]
    ).distinct()
    verified = _resolve_hash_collisions(
        join_on_row_key(texts, candidates, "inner").select(row_key(), "hash", content)
    )

    doc_id = F.col("row_key.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return digests.join(verified, "row_key", "left").select(
        "row_key",
        doc_id.alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Group by ``hash`` and ``content``, returning ``keep_id`` and ``group_size`` per row key."""
    candidates = as_table(candidates)
    groups = candidates.groupBy("hash", "content").agg(
        F.min("row_key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = salted_join(candidates, as_table(groups), ["hash", "content"])
    return members.select("row_key", "keep_id", "group_size").distinct()
