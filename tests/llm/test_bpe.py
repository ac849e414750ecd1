"""Test the streaming BPE codec against the tokenizers library."""

import hashlib
import json
import random
from itertools import islice, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadrat.llm import queries
from quadrat.llm.bpe import BytePairCodec, pack_ids
from quadrat.llm.tokens import bpe_decode, bpe_encode, read_tokenizer
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
)
from tests.samples import rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "7",
    "!",
    "é",
    "😀",
    "<|endoftext|>",
    "<|end",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(definition):
    return BytePairCodec(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def encode_in_chunks(codec, text, chunk_size):
    return b"".join(
        codec.encode(text[i : i + chunk_size] for i in range(0, len(text), chunk_size))
    )


def expected_ids(tokenizer, text):
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


def with_merges(definition, merges):
    spec = json.loads(definition)
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1]
    vocab = {token: i for i, token in enumerate(tokens + [a + b for a, b in merges])}
    model = {**spec["model"], "vocab": vocab, "merges": merges}
    return json.dumps({**spec, "added_tokens": [], "model": model})


@hypothesis_settings
@given(text=edge_case_texts, size=st.integers(1, 20))
def test_encode_matches_reference_for_any_chunk_size(codec, library, text, size):
    assert encode_in_chunks(codec, text, size) == expected_ids(library, text)


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "0123", "-=*'", " \n", " ", "é漢"])
def test_encodes_runs_longer_than_lookahead(codec, library, alphabet):
    run = "".join(random.Random(1).choices(alphabet, k=6 * codec.lookahead))
    text = f"x {run}'s {run}<|endoftext|>{run}x{run}"
    for chunk_size in (1, 97, len(text)):
        assert encode_in_chunks(codec, text, chunk_size) == expected_ids(library, text)


def test_streams_long_word_with_bounded_buffer(codec):
    chunks = repeat("ab" * 50, 1000)
    emitted = b"".join(islice(codec.encode(chunks), 600))
    chars_read = 100 * (1000 - len(list(chunks)))
    chars_emitted = len("".join(codec.decode([np.frombuffer(emitted, "<u4").tolist()])))
    assert (
        20_000 < chars_read < 100_000
        and chars_read - chars_emitted < 2 * codec.lookahead + 400
    )


def test_lookahead_covers_chained_merges(definition):
    """Each merge takes the next merge's right token, so the last letter affects the first token."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    chained_definition = with_merges(
        definition, [[a, b] for a, b in zip(letters, letters[1:])][::-1]
    )
    codec = BytePairCodec(chained_definition)
    tokenizer = Tokenizer.from_str(chained_definition)
    assert codec.lookahead == 25
    assert (
        encode_in_chunks(codec, letters, 1)[:4]
        != encode_in_chunks(codec, letters[:-1], 1)[:4]
    )
    for offset in range(30):
        text = "z" * offset + letters + letters[:-1] + letters
        assert encode_in_chunks(codec, text, 1) == expected_ids(tokenizer, text)


def test_rejects_unsupported_tokenizers(definition):
    with pytest.raises(ValueError, match="earlier ones"):
        BytePairCodec(with_merges(definition, [["ab", "c"], ["a", "b"]]))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_tokenizer("word_bpe_49k.json"))


@hypothesis_settings
@given(ids=st.lists(st.integers(90, 256) | st.integers(0, 50_300)))
def test_incremental_decode_matches_reference_on_invalid_utf8(codec, library, ids):
    decoded = "".join(codec.decode([i] for i in ids))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_round_trips_edge_case_rows(spark, codec, library):
    encoded = bpe_encode(
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS), codec
    )
    expected = [
        (i, expected_ids(library, text), text or "") for i, text in EDGE_CASE_ROWS
    ]
    assert rows(bpe_decode(encoded, codec), "doc_id", "ids", "text") == sort_records(
        expected
    )
    assert rows(bpe_decode(spark.sql("SELECT binary(NULL) AS ids"), codec), "text") == [
        ("",)
    ]
    assert rows(bpe_encode(create_corpus_df(spark, []), codec)) == []


def test_round_trip_query_matches_reference(spark, data_dir, library):
    def expected_count_and_digests(text):
        ids = expected_ids(library, text)
        return len(ids) // 4, *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    documents = fetch_rows("SELECT doc_id, text FROM documents ORDER BY 1", data_dir)
    assert rows(queries.bpe_round_trip(spark, data_dir)) == [
        (i, *expected_count_and_digests(t)) for i, t in documents
    ]
