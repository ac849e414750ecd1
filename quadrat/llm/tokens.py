"""Encode text to token ids and decode token ids to text.

Token ids are stored in a binary column, four little-endian bytes per id. Tokenizer files are read
on the driver and serialised with the job, so executors do not need a local copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrat.llm.batches import with_arrow_columns, lengths_to_offsets, split_words
from quadrat.llm.bpe import NON_PRINTABLE_BYTE_MAP, BytePairCodec, iter_chunks, pack_ids
from quadrat.llm.documents import text_or_empty
from quadrat.operators.skew import repartition_small_input

ID_BYTES = 4
MAX_WORD_CACHE_BYTES = 8 * 2**20

# Most words consist of Latin letters with optional trailing punctuation.
LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.lower() != letter.upper()
)
PUNCTUATION = "!#$%&*,.:;?"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def bpe_encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the token ``ids`` of each text, of any length. Special token strings map to their ids.

    Null and empty texts produce no tokens. Every row is encoded regardless of its document id, and
    other columns are preserved.
    """

    def encode(texts: pa.Array) -> dict[str, list[bytes]]:
        return {
            "ids": [
                b"".join(codec.encode(iter_chunks(text))) for text in texts.to_pylist()
            ]
        }

    return with_arrow_columns(
        repartition_small_input(docs), text_or_empty(), encode, "ids binary"
    )


def bpe_decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. Null ids decode to an empty string."""

    def decode_row(packed_ids: bytes) -> str:
        chunks = iter_chunks(np.frombuffer(packed_ids, "<u4"))
        return "".join(codec.decode(chunk.tolist() for chunk in chunks))

    def decode(ids: pa.Array) -> dict[str, list[str]]:
        return {"text": [decode_row(packed_ids) for packed_ids in ids.to_pylist()]}

    return with_arrow_columns(df, F.coalesce("ids", F.lit(b"")), decode, "text string")


def tokenize(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add token ``ids`` using any ``tokenizers`` definition, without adding special tokens.

    Null texts produce no tokens. A probe text detects byte-level tokenizers that ignore case and
    whitespace. These run several times faster, because each distinct word is encoded only once.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encoder = _CachingEncoder(tokenizer)
    words = (
        f"{letter}{letter}e{suffix}"
        for letter in LETTERS
        for suffix in ["", *PUNCTUATION, PUNCTUATION]
    )
    probe = pa.array(
        [" ".join(words), " It's  one\ttest,\r\n\nof 12 words\x0b-\x0cor so. "]
    )
    can_cache_words = (
        encoder.by_word(probe)["ids"].to_pylist() == encoder.whole(probe)["ids"]
    )
    encode = encoder.by_word if can_cache_words else encoder.whole
    return with_arrow_columns(
        repartition_small_input(docs), text_or_empty(), encode, "ids binary"
    )


class _CachingEncoder:
    """A tokenizer wrapper with a bounded per-task cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def whole(self, texts: pa.Array) -> dict[str, list[bytes]]:
        return {"ids": self._encode(texts.to_pylist())}

    def by_word(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Encode texts word by word, using the cache.

        Alphabetic words skip normalisation and pre-tokenization, which cost more than BPE merges.
        """
        if self.known_bytes > MAX_WORD_CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        words = split_words(texts)
        stripped = pc.ascii_rtrim(words.distinct, PUNCTUATION)
        is_alpha = pc.match_substring_regex(stripped, f"^[{LETTERS}]+$")
        letters = pc.if_else(is_alpha, pc.utf8_lower(stripped), "")
        remainders = pc.if_else(
            is_alpha, pc.utf8_ltrim(words.distinct, LETTERS), words.distinct
        )
        encoded_parts = self._recall(letters, self._merge), self._recall(
            remainders, self._encode
        )
        ids = pc.binary_join_element_wise(*encoded_parts, b"").take(words.codes)
        offsets = lengths_to_offsets(np.bincount(words.rows, minlength=len(texts)))
        return {"ids": pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")}

    def _recall(
        self, words: pa.Array, encode_fn: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = np.asarray(dict_encoded.dictionary)
        ids = pa.array(list(map(self.known.get, unique_words)), pa.binary())
        cache_misses = unique_words[np.asarray(ids.is_null())].tolist()
        new_ids = encode_fn(cache_misses)
        self.known.update(zip(cache_misses, new_ids))
        self.known_bytes += sum(map(len, cache_misses))
        all_ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(new_ids, pa.binary())
        )
        return all_ids.take(dict_encoded.indices)

    def _merge(self, words: list[str]) -> list[bytes]:
        byte_level_words = (
            (
                word
                if word.isascii()
                else word.encode().decode("latin1").translate(NON_PRINTABLE_BYTE_MAP)
            )
            for word in words
        )
        tokenized = map(self.tokenizer.model.tokenize, byte_level_words)
        return [pack_ids([token.id for token in tokens]) for tokens in tokenized]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
