"""Toxicity scoring with a distance-weighted k-nearest-neighbours classifier."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.batches import with_arrow_columns, lengths_to_offsets
from quadrat.llm.block_max import BlockMaxIndex, SparseVectors
from quadrat.llm.documents import balanced_sample, text_or_empty
from quadrat.llm.tfidf import TfidfVocabulary, select_discriminative_terms
from quadrat.operators.skew import bounded_lookup_join, repartition_small_input
from quadrat.workspace import as_table

# Keeps the inverse-distance weight of an exact match finite.
MIN_DISTANCE = 1e-3

SCORE_SCHEMA = """score double, terms array<string>,
    neighbours array<struct<doc_id: long, similarity: double, toxic_share: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over labelled examples, indexed by their TF-IDF vectors.

    Examples with identical vectors are deduplicated into one neighbour, which takes their minimum
    id and votes with the fraction of them labelled toxic.
    """

    space: TfidfVocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    toxic_shares: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = 7,
        max_examples: int = 10_000,
        max_terms: int = 1000,
    ) -> ToxicityModel:
        """Fit on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

        To bound the model size, at most ``max_examples`` are indexed, half from each class, with
        ``max_terms`` each. Document frequencies come from all ``docs``. Null labels are ignored.
        Ids and texts with multiple labels are deduplicated and count as toxic if any label is.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.expr("bool_or(int(toxic) = 1) AS positive")
        )
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = as_table(
            balanced_sample(as_table(matched_labels), "positive", max_examples)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = as_table(
            bounded_lookup_join(texts, sample, ["doc_id"], max_examples)
            .groupBy("text")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.expr("max((positive, weight)) AS label"),
            )
            .select("doc_id", "text", "label.*")
        )
        vocab = TfidfVocabulary.over(
            docs, select_discriminative_terms(examples, max_terms)
        )
        entries = _deduplicate_vectors(examples, vocab)
        vectors = SparseVectors(
            entries.num_rows,
            np.asarray(pc.list_parent_indices(entries["terms"])),
            *(
                np.asarray(pc.list_flatten(entries[name]))
                for name in ("terms", "weights")
            ),
        )
        n_toxic = np.asarray(entries["toxic"])
        n_clean = np.asarray(entries["clean"])
        index = BlockMaxIndex(vectors, len(vocab.idf))
        model = cls(
            vocab,
            index,
            np.asarray(entries["doc_id"]),
            n_toxic / (n_toxic + n_clean),
            k,
        )
        return model._calibrated(vectors, entries) if entries.num_rows else model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability ``score`` and the ``terms`` and ``neighbours`` behind it.

        A null text or one without words has no neighbours and scores as if all neighbours were
        clean. If the model has no examples, every score is 0. Ties are broken by index order.
        Every row is scored on its full text regardless of its id, and other columns are preserved.
        """
        return with_arrow_columns(
            repartition_small_input(docs), text_or_empty(), self._scored, SCORE_SCHEMA
        )

    def _scored(self, texts: pa.Array) -> dict:
        vectors = self.space.vectors(texts)
        indices, similarities = self.index.search(vectors, self.k)
        is_match = indices >= 0
        toxic_shares = np.append(self.toxic_shares, 0.0)[indices]
        neighbours = pa.StructArray.from_arrays(
            [
                self.ids[indices[is_match]],
                similarities[is_match],
                toxic_shares[is_match],
            ],
            ["doc_id", "similarity", "toxic_share"],
        )
        in_vocab = vectors.terms < len(self.space.terms)
        term_offsets = lengths_to_offsets(
            np.bincount(vectors.rows[in_vocab], minlength=len(texts))
        )
        terms = self.space.terms.take(vectors.terms[in_vocab])
        return {
            "score": _sigmoid(
                self.slope * _weighted_vote(similarities, toxic_shares) + self.intercept
            ),
            "terms": pa.ListArray.from_arrays(term_offsets, terms),
            "neighbours": pa.ListArray.from_arrays(
                lengths_to_offsets(is_match.sum(axis=1)), neighbours
            ),
        }

    def _calibrated(self, vectors: SparseVectors, entries: pa.Table) -> ToxicityModel:
        """Return a copy calibrated by Platt scaling on the examples' leave-one-out votes."""
        indices, similarities = self.index.search(vectors, self.k + 1)
        is_self = indices == np.arange(vectors.size)[:, None]
        n_toxic = np.asarray(entries["toxic"])
        n_clean = np.asarray(entries["clean"])
        n_others = (n_toxic + n_clean)[indices] - is_self
        in_top_k = (n_others > 0) & (np.cumsum(n_others > 0, axis=1) <= self.k)
        votes = [
            _weighted_vote(
                similarities * in_top_k,
                (n_toxic[indices] - is_self * label) / np.maximum(n_others, 1),
            )
            for label in (1, 0)
        ]
        weights = [
            np.asarray(entries["toxic_weight"]),
            np.asarray(entries["clean_weight"]),
        ]
        targets = [1 - 1 / (weights[0].sum() + 2), 1 / (weights[1].sum() + 2)]
        slope, intercept = _fit_logistic(
            np.concatenate(votes),
            np.repeat(targets, vectors.size),
            np.concatenate(weights),
        )
        return replace(self, slope=slope, intercept=intercept)


def _deduplicate_vectors(examples: DataFrame, vocab: TfidfVocabulary) -> pa.Table:
    """Group examples by TF-IDF vector, with counts and weights per class.

    Sorting places similar vectors in the same index block, which tightens its score bounds.
    """

    def vectorise(texts: pa.Array) -> dict[str, pa.Array]:
        vectors = vocab.vectors(texts)
        offsets = lengths_to_offsets(np.bincount(vectors.rows, minlength=len(texts)))
        return {
            "terms": pa.ListArray.from_arrays(offsets, vectors.terms),
            "weights": pa.ListArray.from_arrays(offsets, vectors.weights),
        }

    schema = "terms array<long>, weights array<double>"
    return (
        with_arrow_columns(
            repartition_small_input(examples), F.col("text"), vectorise, schema
        )
        .groupBy("terms", "weights")
        .agg(
            F.expr("bigint(min(doc_id)) AS doc_id"),
            F.expr("count_if(positive) AS toxic"),
            F.expr("count_if(NOT positive) AS clean"),
            F.expr("max(if(positive, weight, 0)) * count_if(positive) AS toxic_weight"),
            F.expr(
                "max(if(positive, 0, weight)) * count_if(NOT positive) AS clean_weight"
            ),
        )
        .orderBy("terms", "weights")
        .toArrow()
    )


def _weighted_vote(similarities: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    """Return the neighbours' mean toxic share, weighted by inverse cosine distance."""
    weights = (similarities > 0) / np.maximum(1 - similarities, MIN_DISTANCE)
    return (weights * toxic_shares).sum(axis=1) / np.maximum(weights.sum(axis=1), 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return its slope and intercept.

    A small L2 penalty keeps the solution unique when the slope is underdetermined.
    """
    features = np.column_stack([values, np.ones_like(values)])
    coefs = np.zeros(2)
    penalty = np.diag([1e-3, 1e-9])
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + penalty @ coefs
        hessian = (features.T * weights * probs * (1 - probs)) @ features + penalty
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs
