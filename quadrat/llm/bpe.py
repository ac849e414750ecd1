"""Streaming byte-level BPE tokenizer whose memory use is independent of the text length.

Later text can change a token only through a chain of merges of increasing rank, so a bounded
lookahead is sufficient; see Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
Token ids are packed as little-endian unsigned 32-bit integers, the format training jobs read.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import count, repeat

import numpy as np
from tokenizers import Regex, normalizers

CHUNK_SIZE = 4096
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32
NO_MERGE = sys.maxsize

# The byte-level pre-tokenization pattern. Merges never cross the boundaries of its pieces.
PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Tokenizer files map printable bytes to themselves, and the rest to code points starting at 256.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTE_MAP = dict(
    zip(sorted({*range(256)} - {*PRINTABLE_BYTES}), count(256))
)


class BytePairCodec:
    """Streaming encoder and decoder for a byte-level BPE file from the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        char_to_byte = {
            chr(byte).translate(NON_PRINTABLE_BYTE_MAP): byte for byte in range(256)
        }
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]

        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.spelling = {
            token_id: text.encode() for text, token_id in self.special.items()
        }
        for token in vocab.keys() - self.special.keys():
            self.spelling[vocab[token]] = bytes(map(char_to_byte.get, token))
        self.byte_ids = [
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.products = [vocab[a + b] for a, b in merges]
        self.lookahead = self._sufficient_lookahead()

        classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
        self._piece = re.compile(
            PRETOKENIZE_PATTERN.format(**_expand_char_classes(classes, sys.maxunicode))
        )
        self._narrow_piece = re.compile(
            PRETOKENIZE_PATTERN.format(**_expand_char_classes(classes, 0xFFFF))
        )
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cache: dict[str, bytes] = {}

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Encode text chunks, yielding packed token ids as soon as later input cannot change them.

        Only two buffers carry over between chunks: ``tail``, the text not yet pre-tokenized, and
        ``pending``, the unencoded bytes of a long piece that continues in ``tail``.
        """
        pending, tail = b"", ""
        for text, terminator in self._between_specials(chunks):
            pieces, tail = self._pieces(tail + text), ""
            while (
                terminator is None
                and pieces
                and (not tail or len(pieces[-1]) + len(tail) < 3)
            ):
                tail = pieces.pop() + tail
            if pending and pieces:
                yield pack_ids(self.merge(pending + pieces.pop(0).encode()))
                pending = b""
            get_cached = self._cache.get
            yield b"".join(
                [get_cached(piece) or self._learn(piece) for piece in pieces]
            )
            if terminator:
                yield terminator
            if len(tail) > self.lookahead + 3:
                # Keep two characters, which is enough for the pattern to resume matching this run.
                stable_ids, pending = self._settle(pending + tail[:-2].encode())
                tail = tail[-2:]
                yield pack_ids(stable_ids)

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode chunks of token ids to text, skipping unknown ids.

        The incremental UTF-8 decoder buffers incomplete characters and replaces invalid bytes
        with U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield decoder.decode(b"".join(map(self.spelling.get, ids, repeat(b""))))
        yield decoder.decode(b"", final=True)

    def merge(self, data: bytes) -> list[int]:
        """Return a piece's token ids by repeatedly merging the lowest-rank pair, leftmost first."""
        ids = [self.byte_ids[byte] for byte in data]
        get_rank = self.ranks.get
        ranks = [*map(get_rank, zip(ids, ids[1:]), repeat(NO_MERGE)), NO_MERGE]
        while (rank := min(ranks)) != NO_MERGE:
            pos = ranks.index(rank)
            del ids[pos], ranks[pos]
            ids[pos] = merged = self.products[rank]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged), NO_MERGE)
            if pos + 1 < len(ids):
                ranks[pos] = get_rank((merged, ids[pos + 1]), NO_MERGE)
        return ids

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the trailing bytes whose tokens later input can still change.

        Process the merges in rank order. The unstable suffix starts empty, and a merge extends it
        by the length of its left token if its right token is at the suffix boundary.
        ``max_suffix`` holds the longest possible suffix when a given token is at that boundary.
        """
        max_suffix = dict.fromkeys(self.spelling, 0)
        seen_ids = set(self.byte_ids)
        for (left, right), merged in zip(self.ranks, self.products, strict=True):
            if left not in seen_ids or right not in seen_ids or merged in seen_ids:
                raise ValueError("Each merge must make a new token from earlier ones")
            seen_ids.add(merged)
            suffix_length = max_suffix[right] + len(self.spelling[left])
            max_suffix[left] = max_suffix[merged] = max(max_suffix[left], suffix_length)
        return max(max_suffix.values())

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize text, using the 3x faster BMP-only pattern (up to U+FFFF) when possible."""
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._narrow_piece if is_bmp else self._piece).findall(text)

    def _settle(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the stable leading ids of a possibly incomplete piece, and the remaining bytes."""
        stable_ids: list[int] = []
        window, step = b"", self.lookahead + 1
        for start in range(0, len(data), step):
            window += data[start : start + step]
            for token_id in self.merge(window):
                if len(window) - len(self.spelling[token_id]) < self.lookahead:
                    break
                stable_ids.append(token_id)
                window = window[len(self.spelling[token_id]) :]
        return stable_ids, window

    def _learn(self, piece: str) -> bytes:
        """Encode a complete piece, caching the result if the piece is short."""
        if len(piece) > MAX_CACHED_PIECE_LENGTH:
            stable_ids, remainder = self._settle(piece.encode())
            return pack_ids(stable_ids + self.merge(remainder))
        if len(self._cache) == MAX_CACHED_PIECES:
            self._cache.clear()
        packed = self._cache[piece] = pack_ids(self.merge(piece.encode()))
        return packed

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the input on special tokens, yielding ``(text, terminator)`` pairs.

        The terminator is a packed special token id, ``b""`` at the end of input, or otherwise None.
        """
        overlap = max(map(len, self.special), default=1) - 1
        buffer = ""
        chunks = iter(chunks)
        chunk = next(chunks, "")
        while chunk is not None:
            buffer = buffer + chunk
            chunk = next(chunks, None)
            start = 0
            safe_end = len(buffer) if chunk is None else len(buffer) - overlap
            while (
                match := self._special.search(buffer, start)
            ) and match.start() < safe_end:
                yield buffer[start : match.start()], pack_ids([self.special[match[0]]])
                start = match.end()
            safe_end = max(start, safe_end)
            yield buffer[start:safe_end], b"" if chunk is None else None
            buffer = buffer[safe_end:]


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def iter_chunks(values: str | np.ndarray) -> Iterator:
    """Iterate over a string or array in chunks of ``CHUNK_SIZE`` items."""
    return (
        values[start : start + CHUNK_SIZE]
        for start in range(0, len(values), CHUNK_SIZE)
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE tokenizers can be streamed")


def _expand_char_classes(
    classes: dict[str, str], max_code_point: int
) -> dict[str, str]:
    """Expand character classes to ranges using the ``tokenizers`` Unicode version, not Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, max_code_point + 1)]))
    ranges = {}
    for name, pattern in classes.items():
        class_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        code_points = np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        ranges[name] = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return ranges
