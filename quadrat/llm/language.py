"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.llm.batches import with_arrow_columns, lengths_to_offsets, concat_ranges
from quadrat.llm.documents import balanced_sample
from quadrat.llm.gru import PAD, Weights, init_weights, predict_proba, train
from quadrat.operators.skew import repartition_small_input

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Lowercase A-Z. Digits and punctuation (except apostrophes) map to PAD so that they leave the
# hidden state unchanged.
BYTE_TO_SYMBOL = np.array(list(bytes(range(256)).lower()), np.int16)
BYTE_TO_SYMBOL[list((string.digits + string.punctuation).replace("'", "").encode())] = (
    PAD
)

# Texts are split into windows and batched, which bounds the recurrent loop for long texts.
WINDOW_BYTES = 192
WINDOW_BATCH_SIZE = 768

EXCERPT_CHARACTERS = 400
SNIPPET_BYTES = 48
SNIPPETS_PER_STEP = 48
LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output class."""

    languages: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 4000,
        hidden_size: int = 8,
        steps: int = 300,
    ) -> LanguageModel:
        """Train on rows that have a ``lang`` label and at least one letter in ``text``.

        Samples up to ``max_examples`` documents, roughly balanced by language, and uses one excerpt
        from each. Increase ``hidden_size`` and ``steps`` for more than a handful of languages.
        """
        max_offset = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
        start = (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int")
        excerpt = F.substring("text", start, EXCERPT_CHARACTERS).alias("excerpt")
        eligible_docs = docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(
            "doc_id", "lang", excerpt
        )
        examples = balanced_sample(eligible_docs, "lang", max_examples).collect()
        languages = tuple(sorted({example.lang for example in examples}))
        excerpts = [
            b" ".join(e.excerpt.encode() for e in examples if e.lang == language)
            for language in languages
        ]
        rng = np.random.default_rng(0)
        weights = init_weights(hidden_size, max(len(languages), 1), rng)
        learning_rates = np.linspace(
            LEARNING_RATE, 0, steps if languages else 0, endpoint=False
        )
        return cls(
            languages,
            train(weights, _iter_training_batches(excerpts, rng), learning_rates),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's mean probability per byte.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the
        training set was empty. Ties are broken alphabetically. Every row is scored on its full
        text regardless of its id, and other columns pass through.
        """
        schema = "lang_pred string, score double"
        return with_arrow_columns(
            repartition_small_input(docs), self._readable(), self._pooled, schema
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``, the contiguous UTF-8 byte ranges of each language; empty for ``und``."""
        schema = "spans array<struct<start: long, length: long, lang: string>>"
        return with_arrow_columns(
            repartition_small_input(docs), self._readable(), self._runs, schema
        )

    def _readable(self) -> Column:
        is_classifiable = F.lit(bool(self.languages)) & F.col("text").rlike(
            LETTER_PATTERN
        )
        return F.when(is_classifiable, F.col("text")).otherwise("")

    def _labelled(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, a valid-position mask and language probabilities per window batch."""
        lengths = pc.binary_length(texts).to_numpy()
        data = _encode_symbols(texts.cast(pa.large_binary()).to_pylist())
        offsets = lengths_to_offsets(lengths)
        window_counts = -(-lengths // WINDOW_BYTES)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[rows] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        for batch_start in range(0, len(rows), WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
            positions = starts[batch] + np.arange(WINDOW_BYTES)[:, None]
            valid_mask = positions < offsets[rows[batch] + 1]
            symbols = np.where(valid_mask, data.take(positions, mode="clip"), PAD)
            yield rows[batch], valid_mask, predict_proba(self.weights, symbols)

    def _pooled(self, texts: pa.Array) -> dict[str, np.ndarray]:
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for rows, valid_mask, probs in self._labelled(texts):
            np.add.at(totals[:, 1:], rows, (probs * valid_mask).sum(axis=1).T)
        return {
            "lang_pred": np.array([UNDETERMINED, *self.languages], object)[
                totals.argmax(axis=1)
            ],
            "score": totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9),
        }

    def _runs(self, texts: pa.Array) -> dict[str, list]:
        label_batches = [
            probs.argmax(axis=0).T[valid_mask.T]
            for _, valid_mask, probs in self._labelled(texts)
        ]
        labels = np.concatenate([np.zeros(0, int), *label_batches])
        spans = []
        for doc_labels in np.split(labels, np.cumsum(pc.binary_length(texts))[:-1]):
            boundaries = np.flatnonzero(
                np.diff(doc_labels, prepend=-1, append=-1)
            ).tolist()
            spans.append(
                [
                    (a, b - a, self.languages[doc_labels[a]])
                    for a, b in zip(boundaries, boundaries[1:])
                ]
            )
        return {"spans": spans}


def _encode_symbols(texts: Sequence[bytes]) -> np.ndarray:
    return BYTE_TO_SYMBOL[np.frombuffer(b"".join(texts), np.uint8)]


def _iter_training_batches(
    texts: Sequence[bytes], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield training batches indefinitely, sampled from one text per language.

    Some snippets are truncated to simulate short documents, and some switch language partway
    through so that the model learns to label each position from its local context.
    """
    data = _encode_symbols(texts)
    lengths = np.array([len(text) for text in texts])
    starts = lengths_to_offsets(lengths)
    steps = np.arange(SNIPPET_BYTES)[:, None]
    batch_size = SNIPPETS_PER_STEP
    while True:
        switch_step, end_step = rng.integers(1, 4 * SNIPPET_BYTES, (2, batch_size))
        labels = np.where(
            steps < switch_step, *rng.integers(len(texts), size=(2, batch_size))
        )
        positions = (rng.integers(2**31, size=batch_size) + steps) % lengths[labels]
        yield np.where(steps < end_step, data[starts[labels] + positions], PAD), labels
