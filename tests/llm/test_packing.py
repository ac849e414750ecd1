"""Test tokenisation, chunking and best-fit vector bin packing against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quadrat.llm import queries
from quadrat.llm.bpe import pack_ids
from quadrat.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from quadrat.llm.tokens import (
    LETTERS,
    PUNCTUATION,
    _CachingEncoder,
    read_tokenizer,
    tokenize,
)
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
)
from tests.samples import rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(records):
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    for i, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            yield i, piece_index, start, len(piece_tokens), zlib.crc32(
                pack_ids(piece_tokens)
            )


def validate_sequence_lengths(packed, capacity=SequenceCapacity()):
    """Assert that sequences are contiguous and within capacity, and return their piece lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert all(
            [sum(lengths), len(lengths), sum(n * n for n in lengths)]
            <= capacity.limits()
        )
    return list(sequences.values())


@pytest.mark.parametrize("weights", [(1.0, 0.0, 0.0), (1.0, 0.5, 2.0)])
def test_best_fit_matches_reference(weights):
    capacity = SequenceCapacity(tokens=64, documents=4, attention=2048, weights=weights)
    lengths = np.sort(np.random.default_rng(1).integers(1, 46, 200))[::-1]
    bins, expected = [], []
    for length in lengths:
        candidates = []
        for bin_index, contents in enumerate(
            [*bin_lengths, length] for bin_lengths in bins
        ):
            used = sum(contents), len(contents), sum(n * n for n in contents)
            residuals = [
                1 - amount / limit for amount, limit in zip(used, capacity.limits())
            ]
            if min(residuals) >= 0:
                candidates.append(
                    (sum(w * r**2 for w, r in zip(weights, residuals)), bin_index)
                )
        if not candidates:
            bins.append([])
        best_bin = min(candidates, default=(0, len(bins) - 1))[1]
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert list(zip(*best_fit(lengths, capacity))) == expected


def test_oversized_piece_gets_its_own_sequence():
    sequence_ids, _ = best_fit(
        np.array([40, 3, 3]), SequenceCapacity(tokens=64, attention=100)
    )
    assert sequence_ids.tolist() == [0, 1, 1]


def test_respects_capacity_limits_across_shards(spark):
    pieces = spark.range(3000).selectExpr(
        "id doc_id", "0 AS piece", "1 + id * id % 37 AS length"
    )
    capacity = SequenceCapacity(tokens=100, documents=6, attention=2500)
    packed = pack_pieces(
        pieces.selectExpr("*", "'extra' AS offset"), capacity, shard_pieces=400
    )
    assert sum(map(len, validate_sequence_lengths(packed, capacity))) == 3000
    assert rows(packed) == rows(
        pack_pieces(pieces.repartition(5), capacity, shard_pieces=400)
    )


def test_null_doc_ids_do_not_skew_shards(spark, any_size):
    pieces = spark.range(3000).selectExpr(
        "if(id < 1500, id, NULL) doc_id", "0 piece", "7L length"
    )
    packed = pack_pieces(pieces, SequenceCapacity(tokens=70), shard_pieces=301)
    assert (
        sum(map(len, validate_sequence_lengths(packed, SequenceCapacity(tokens=70))))
        == 3000
    )
    shard_sizes = Counter(
        sequence_id % 10 for (sequence_id,) in rows(packed, "sequence_id")
    )
    assert max(shard_sizes.values()) < 450


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokenize_matches_reference(spark, name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    expected = [
        (i, pack_ids(tokenizer.encode(text or "").ids)) for i, text in EDGE_CASE_ROWS
    ]
    actual = tokenize(
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS), read_tokenizer(name)
    )
    assert rows(actual, "doc_id", "ids") == sort_records(expected)


def test_per_word_encoding_matches_full_text_encoding():
    encoder = _CachingEncoder(Tokenizer.from_str(read_tokenizer("word_bpe_49k.json")))
    edge_case_chars = "   \n\t'''s01-İΣς\u0301\u030c\u00a0\x85\x1c\x00漢😀"
    fragments = [
        *LETTERS,
        *PUNCTUATION * 3,
        *edge_case_chars * 4,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
    ]
    rng = random.Random(1)
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(10_000)]
    )
    assert encoder.by_word(texts)["ids"].to_pylist() == encoder.whole(texts)["ids"]


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    records = [*EDGE_CASE_ROWS, (20, "a " * 2047), (21, "a " * 2048)]
    packed = queries.build_packing_plan(
        create_df_with_conflicting_columns(spark, records)
    )
    assert rows(packed, *PIECE_COLUMNS) == sort_records(expected_pieces(records))
    assert validate_sequence_lengths(packed)
    assert rows(queries.build_packing_plan(create_corpus_df(spark, []))) == []


def test_assembled_sequences_concatenate_piece_token_ids(spark):
    documents = {1: [5] * 7, 2: [6], 3: []}
    records = [(i, pack_ids(ids)) for i, ids in documents.items()]
    encoded = create_small_df(spark, records, "doc_id long, ids binary")
    packed = pack_pieces(
        split_into_pieces(encoded, max_tokens=6, end_id=9), SequenceCapacity(tokens=6)
    )
    assert rows(assemble_sequences(packed)) == [
        (0, pack_ids([5] * 6), [1], [0]),
        (1, pack_ids([5, 9, 6, 9, 9]), [1, 2, 3], [0, 2, 4]),
    ]


def test_packing_query_is_near_optimal(spark, data_dir):
    packed = queries.sequence_packing(spark, data_dir)
    documents = fetch_rows("SELECT doc_id, text FROM documents", data_dir)
    assert rows(packed, *PIECE_COLUMNS) == sorted(expected_pieces(documents))
    sequences = validate_sequence_lengths(packed)
    assert len(sequences) <= 1.005 * math.ceil(sum(map(sum, sequences)) / 2048)
