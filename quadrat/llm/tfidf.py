"""TF-IDF vectors over the terms that discriminate between two classes of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    flatten_parts,
    concat_ranges,
    iter_slices,
    split_words,
)
from quadrat.llm.block_max import SparseVectors
from quadrat.llm.documents import text_or_empty
from quadrat.operators.skew import repartition_small_input

# Also count each word's prefixes of these lengths as stems, so unseen inflections still match.
STEM_LENGTHS = range(3, 9)

# Critical value for the G-test, exceeded by chance for about one term in 30,000.
SIGNIFICANCE_THRESHOLD = 16.0
MIN_RATE_RATIO = 10
MAX_CANDIDATE_TERMS = 100_000
TERMS_PER_EXAMPLE = 32


@dataclass(frozen=True)
class TfidfVocabulary:
    """Selected ``terms`` with their inverse document frequencies.

    An extra final dimension holds the total word count. It down-weights terms in long texts and
    makes texts without any vocabulary terms nearest neighbours of each other.
    """

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def over(cls, corpus: DataFrame, terms: Sequence[str]) -> TfidfVocabulary:
        """Fit IDF weights from each term's document frequency in the whole ``corpus``."""
        vocabulary = pa.array(terms, pa.string())

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(vocabulary) + 1, np.int64)
            for texts in iter_slices(batch["text"] for batch in batches):
                totals += np.bincount(
                    count_terms(texts, vocabulary)[0].terms, minlength=len(totals)
                )
            yield pa.record_batch(
                [np.arange(len(totals)), totals], ["term", "documents"]
            )

        limit_arrow_batch_size(corpus.sparkSession)
        texts = repartition_small_input(corpus).select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(count_doc_freqs, "term long, documents long")
        doc_freqs = np.zeros(len(vocabulary) + 1)
        for term_id, total in partial_counts.groupBy("term").sum("documents").collect():
            doc_freqs[term_id] = total
        return cls(vocabulary, 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs)))

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised ``sqrt(tf) * idf`` vectors, empty for texts without words."""
        counts, _ = count_terms(texts, self.terms)
        weights = np.sqrt(counts.weights) * self.idf[counts.terms]
        norms = np.sqrt(np.bincount(counts.rows, weights**2, counts.size))
        return counts._replace(weights=weights / norms[counts.rows])


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select terms that are strongly and significantly over-represented in ``positive`` examples.

    A second pass retests the candidates, counting only the top-ranked terms of each positive
    example. This caps the terms contributed by a group of near duplicates, whose words would
    otherwise all appear discriminative.
    """
    class_sizes = dict(examples.groupBy("positive").count().collect())
    if len(class_sizes) < 2:
        return []
    limit_arrow_batch_size(examples.sparkSession)
    candidates = pa.array(
        _find_significant_terms(examples, class_sizes, MAX_CANDIDATE_TERMS), pa.string()
    )
    return _find_significant_terms(examples, class_sizes, max_terms, candidates)


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseVectors, pa.Array]:
    """Count term frequencies and total words per text; ``terms`` defaults to all that occur.

    Terms are lower-cased runs of letters and digits, and their stems written as ``stem*``.
    """
    tokens = split_words(texts)
    words = flatten_parts(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
    )
    forms = [words.distinct]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.distinct, length, 2**31 - 1, "*")
        forms.append(pc.if_else(pc.greater(pc.utf8_length(stems), length), stems, None))
    terms = pa.concat_arrays(forms).drop_null().unique() if terms is None else terms
    term_ids = [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
    term_ids = np.column_stack([*term_ids, np.full(len(words.distinct), len(terms))])[
        words.codes
    ]

    in_vocabulary = term_ids >= 0
    terms_per_token = np.bincount(
        words.rows, in_vocabulary.sum(axis=1), len(tokens.distinct)
    ).astype(np.int64)
    lengths = terms_per_token[tokens.codes]
    matched_ids = term_ids[in_vocabulary][
        concat_ranges(lengths_to_offsets(terms_per_token)[tokens.codes], lengths)
    ]
    num_features = len(terms) + 1
    flat_indices, counts = np.unique(
        np.repeat(tokens.rows, lengths) * num_features + matched_ids, return_counts=True
    )
    return (
        SparseVectors(
            len(texts),
            flat_indices // num_features,
            flat_indices % num_features,
            counts,
        ),
        terms,
    )


def _find_significant_terms(
    examples: DataFrame,
    class_sizes: dict[bool, int],
    max_terms: int,
    ranked_terms: pa.Array | None = None,
) -> list[str]:
    """Return the significant terms in descending order of G statistic.

    ``a`` and ``b`` are a term's document frequencies in the positive and negative examples.
    """

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            counts, terms = count_terms(batch["text"], ranked_terms)
            is_positive = np.asarray(batch["positive"])[counts.rows]
            term_rank = np.arange(len(counts.rows)) - np.searchsorted(
                counts.rows, counts.rows
            )
            is_counted_positive = (
                is_positive
                if ranked_terms is None
                else is_positive & (term_rank < TERMS_PER_EXAMPLE)
            )
            a, b = (
                np.bincount(counts.terms[class_mask], minlength=len(terms) + 1)[:-1]
                for class_mask in (is_counted_positive, ~is_positive)
            )
            yield pa.record_batch([terms, a, b], ["term", "a", "b"]).filter(a + b > 0)

    n_pos = class_sizes[True]
    n_neg = class_sizes[False]
    cells = [("a", n_pos, "a + b"), ("b", n_neg, "a + b")]
    cells += [
        (f"{size} - {observed}", size, f"{n_pos + n_neg} - a - b")
        for observed, size, _ in cells
    ]
    g_statistic = " + ".join(
        f"if({observed} = 0, 0, 2 * ({observed}) * ln(({observed}) * {n_pos + n_neg}D / {size} / ({margin})))"
        for observed, size, margin in cells
    )
    significant_terms = (
        repartition_small_input(examples.select("text", "positive"))
        .mapInArrow(count_by_class, "term string, a long, b long")
        .groupBy("term")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .filter(
            f"a * {n_neg} > {MIN_RATE_RATIO} * b * {n_pos} AND {g_statistic} >= {SIGNIFICANCE_THRESHOLD}"
        )
    )
    top_terms = significant_terms.orderBy(F.expr(g_statistic).desc(), "term").limit(
        max_terms
    )
    return [row.term for row in top_terms.collect()]
