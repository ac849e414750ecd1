"""Near-duplicate detection with SimHash, using covering LSH to avoid false negatives.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import array_sql, with_columns_evaluated_once
from quadrat.llm.batches import with_arrow_columns, iter_slices
from quadrat.llm.documents import (
    WORD_PATTERN,
    ascii_lower,
    let,
    select_unique_docs,
    row_key,
    text_or_empty,
    make_temp_column_name,
)
from quadrat.operators.components import with_component
from quadrat.operators.skew import bounded_lookup_join, repartition_small_input
from quadrat.workspace import as_table, create_small_df

FINGERPRINT_BITS = 64
MAX_HAMMING_DISTANCE = 7
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 256,
) -> DataFrame:
    """Return one row per document with ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest ``doc_id``. That id is null only if the component has
    no non-null ids. Texts without words, null included, have fingerprint zero and are matched
    normally. Duplicate rows are preserved, texts are never truncated, other columns are ignored,
    and empty input gives empty output.

    Fingerprints are deduplicated before the search. Buckets larger than ``bucket_size`` are split
    by further covering masks, so no edge is lost and no task compares an unbounded group.
    """
    components = _assign_components(docs, shingle_words, max_distance, bucket_size)
    return components.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with the smallest ``doc_id``."""
    components = _assign_components(docs, shingle_words, max_distance, bucket_size)
    representatives = components.filter("row_key.doc_id <=> component_id")
    return select_unique_docs(
        docs,
        representatives.groupBy("component").agg(F.min("row_key").alias("row_key")),
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    hashes_col = make_temp_column_name()
    hashed = with_columns_evaluated_once(
        repartition_small_input(docs), **{hashes_col: let(words, hash_shingles)}
    )
    return with_arrow_columns(
        hashed, F.col(hashes_col), _compute_majority_bits, "fingerprint long"
    ).drop(hashes_col)


def build_covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Build a covering family of masks that extend ``parent_mask``.

    For any ``max_distance`` free bits, at least one mask excludes them all. Each free bit gets a
    non-zero vector of ``max_distance + 1`` bits, and mask ``v`` selects the bits whose vector has
    an odd dot product with ``v``. No ``max_distance`` vectors can span the space, so some ``v`` is
    orthogonal to all of them. Masks are signed to match Spark's long type.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not parent_mask >> bit & 1]
    masks = set()
    for v in vectors:
        selected_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        masks.add(
            ((parent_mask | sum(1 << bit for bit in selected_bits)) + 2**63) % 2**64
            - 2**63
        )
    return sorted(masks)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    Each bucket split fixes about half of its free bits, so the search ends after a few passes.
    Only the masks in use are collected to the driver; ``max_distance`` alone bounds their number.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE or bucket_size < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_HAMMING_DISTANCE} and bucket_size at least 2**max_distance"
        )
    bucket_keys = ["mask", "key"]
    pending = fingerprints
    parent_masks = [0]
    final_entries = []
    while parent_masks:
        entries = _split_buckets(pending, parent_masks, max_distance)
        oversized = as_table(
            entries.groupBy(bucket_keys).count().filter(F.col("count") > bucket_size)
        )
        oversized_per_mask = dict(oversized.groupBy("mask").agg(F.count("*")).collect())
        flagged = bounded_lookup_join(
            entries, oversized, bucket_keys, sum(oversized_per_mask.values()), "left"
        )
        final_entries.append(flagged.filter("count IS NULL"))
        if parent_masks := list(oversized_per_mask):
            pending = as_table(
                flagged.filter("count IS NOT NULL").select("fingerprint", "mask")
            )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in iter_slices(batch["members"] for batch in batches):
            yield pa.record_batch(
                _find_spanning_edges(buckets, max_distance), ["a", "b"]
            )

    members = F.collect_set("fingerprint").alias("members")
    buckets = (
        reduce(DataFrame.unionByName, final_entries).groupBy(bucket_keys).agg(members)
    )
    candidate_buckets = buckets.filter("size(members) > 1").select("members")
    return candidate_buckets.mapInArrow(find_bucket_edges, "a long, b long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Label each ``row_key`` with its fingerprint and its component's min fingerprint and id."""
    keyed_docs = docs.select(row_key(), "text")
    fingerprints = as_table(with_fingerprint(keyed_docs, shingle_words).drop("text"))
    nodes = as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("row_key.doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = find_fingerprint_edges(nodes, max_distance, bucket_size)
    labelled = as_table(with_component(nodes, "fingerprint", edges, remainder_links=0))
    component_stats = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    duplicate_groups = as_table(component_stats.filter("size > 1").drop("size"))
    members = labelled.select("fingerprint", "component")
    component_lookup = as_table(
        bounded_lookup_join(
            members, duplicate_groups, ["component"], duplicate_groups.count()
        )
    )
    return bounded_lookup_join(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        component_lookup.count(),
        "left",
    ).withColumns(
        {
            "component": F.coalesce("component", "fingerprint"),
            "component_id": F.coalesce("component_id", "row_key.doc_id"),
        }
    )


def _split_buckets(
    entries: DataFrame, parent_masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to a bucket for every mask that extends its current mask."""
    mask_pairs = [
        (parent, child)
        for parent in parent_masks
        for child in build_covering_masks(max_distance, parent)
    ]
    if len(parent_masks) == 1:
        child_masks_sql = array_sql([child for _, child in mask_pairs], "BIGINT")
        expanded = entries.selectExpr(
            "fingerprint", f"explode({child_masks_sql}) AS finer"
        )
    else:
        masks = create_small_df(
            entries.sparkSession, mask_pairs, "mask long, finer long"
        )
        expanded = bounded_lookup_join(entries, masks, ["mask"], len(mask_pairs))
    child_entries = expanded.selectExpr(
        "fingerprint", "finer AS mask", "fingerprint & finer AS key"
    )
    has_duplicate_masks = len({child for _, child in mask_pairs}) < len(mask_pairs)
    return child_entries.distinct() if has_duplicate_masks else child_entries


def _compute_majority_bits(hashes: pa.ListArray) -> dict[str, np.ndarray]:
    """Compute the bitwise majority of each hash list, using one histogram per byte position."""
    octets = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bin_offsets = pc.list_parent_indices(hashes).to_numpy() * 256
    bit_counts = [
        np.bincount(bin_offsets + octet, minlength=len(hashes) * 256).reshape(-1, 256)
        @ BYTE_TO_BITS
        for octet in octets.T
    ]
    majority = 2 * np.hstack(bit_counts) > hashes.value_lengths().to_numpy()[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> list[np.ndarray]:
    """Compare all pairs in each bucket and emit only edges from fingerprints to their roots."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct))
    left = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        root = _union_sets(root, node_ids[matches], node_ids[matches + offset])
    is_non_root = root != np.arange(len(root))
    return [distinct[is_non_root], distinct[root[is_non_root]]]


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``a[i]`` and ``b[i]`` for all ``i``; return each node's root."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
