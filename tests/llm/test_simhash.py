"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quadrat.llm import queries
from quadrat.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicates,
)
from quadrat.workspace import as_table, create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
    prose,
    split_words,
)
from tests.samples import expected_components, rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_hamming_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(records):
    fingerprints = [(i, fingerprint(text)) for i, text in records]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = expected_components(
        distinct_fingerprints, find_pairs_within_hamming_distance(distinct_fingerprints)
    )
    canonical_ids = {
        components[value]: i for i, value in reversed(sort_records(fingerprints))
    }
    return [(i, value, canonical_ids[components[value]]) for i, value in fingerprints]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, build_covering_masks(3)[0]])
def test_masks_cover_all_bit_flips_within_distance(distance, fixed):
    masks = build_covering_masks(distance, fixed)
    assert len(masks) == 2 ** (distance + 1) - 1 and all(
        mask & fixed == fixed for mask in masks
    )
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], distance
    ):
        assert any(not mask & sum(bits) for mask in masks)


def test_oversized_buckets_preserve_connected_components(spark, any_size):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(3, 5)) for _ in range(500)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows(find_fingerprint_edges(fingerprints_df, max_distance=3, bucket_size=8))
    expected = expected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) / 2
    assert expected_components(fingerprints, edges) == expected


def test_standard_table_groups_match_brute_force(spark, data_dir):
    expected = expected_groups(
        fetch_rows("SELECT doc_id, text FROM documents", data_dir)
    )
    actual = rows(queries.simhash_dedup(spark, data_dir))
    assert actual == sorted(
        (i, f"{value:016x}", canonical_id) for i, value, canonical_id in expected
    )


def test_deduplicates_edge_case_rows_and_transitive_matches(spark):
    words = prose("chain", 3000).split()
    records = [
        *EDGE_CASE_ROWS,
        *((100 - i, " ".join(words[8 * i :])) for i in range(40)),
    ]
    docs_df = create_df_with_conflicting_columns(spark, records)
    expected = expected_groups(records)
    assert rows(find_near_duplicates(docs_df)) == sort_records(
        (i, to_signed_int64(v), canonical_id) for i, v, canonical_id in expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sort_records(
        {(canonical_id,) for _, _, canonical_id in expected}
    )


def test_text_column_is_shuffled_once(spark, as_if_large, capsys):
    drop_near_duplicates(
        as_table(create_corpus_df(spark, ["one", "One", "two"]))
    ).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("text#" in exchange or "first#" in exchange for exchange in exchanges) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_corpus_df(spark, []))) == []


def test_rejects_max_distance_requiring_too_many_masks(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), max_distance=12, bucket_size=256
        )
