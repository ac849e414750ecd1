"""Test block-max search against a dense matrix product, and toxicity scoring on held-out texts."""

import math
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from quadrat.llm import queries
from quadrat.llm.block_max import BlockMaxIndex, SparseVectors
from quadrat.llm.tfidf import TfidfVocabulary, select_discriminative_terms
from quadrat.llm.toxicity import ToxicityModel
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    prose,
)
from tests.samples import rows

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_vectors(dense):
    row_indices, term_indices = np.nonzero(dense)
    return SparseVectors(
        len(dense), row_indices, term_indices, dense[row_indices, term_indices]
    )


@pytest.mark.parametrize("k", [1, 5, 900])
def test_search_is_exact_with_many_ties(k):
    rng = np.random.default_rng(k)
    vectors, query_vectors = (rng.poisson(0.1, (size, 30)) / 4 for size in (640, 600))
    neighbours, scores = BlockMaxIndex(
        to_sparse_vectors(vectors), 30, block_size=16
    ).search(to_sparse_vectors(query_vectors), k)
    for dot_products, indices, query_scores in zip(
        query_vectors @ vectors.T, neighbours, scores
    ):
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[i] > 0
        ]
        assert indices.tolist() == expected + [-1] * (k - len(expected))
        assert query_scores[: len(expected)].tolist() == dot_products[expected].tolist()


def test_search_prunes_most_blocks():
    vectors = np.repeat(np.eye(40), 16, axis=0) + 0.01
    index = BlockMaxIndex(to_sparse_vectors(vectors), 40, block_size=16)
    with mock.patch.object(
        index, "block_scores", wraps=index.block_scores
    ) as block_scores_spy:
        neighbours, _ = index.search(to_sparse_vectors(vectors[[100]]), 3)
    assert neighbours.tolist() == [[96, 97, 98]] and block_scores_spy.call_count == 1


def test_vectors_weight_words_and_stems_by_corpus_idf(spark):
    texts = ["Grumble, grumbled... GRUMBLE-x", "grum", "other", None]
    vocabulary = TfidfVocabulary.over(
        create_corpus_df(spark, texts), ["grumble", "grum*", "absent"]
    )
    vectors = vocabulary.vectors(pa.array([texts[0], "?"]))
    weights = np.sqrt([2, 3, 4]) * [1 + math.log(4 / 2), 1 + math.log(4 / 3), 1]
    assert vectors.rows.tolist() == [0, 0, 0] and vectors.terms.tolist() == [0, 1, 3]
    np.testing.assert_allclose(vectors.weights, weights / np.linalg.norm(weights))


def test_near_duplicates_do_not_dominate_term_selection(spark):
    examples = [(prose(i, 50), False) for i in range(300)]
    examples += [(f"{prose(i, 50)} zzyx", True) for i in range(300, 330)]
    examples += [(f"{prose('copied', 400)} {i}", True) for i in range(150)]
    terms = select_discriminative_terms(
        create_small_df(spark, examples, "text string, positive boolean"), 100
    )
    assert "zzyx" in terms and len(terms) < 50


def test_scores_include_evidence_and_edge_case_rows_are_non_toxic(spark):
    """'Zzyx' is a placeholder for an insult with many inflections."""
    insults = {i: f" zzyx{prose(-i, 1)}" * 2 for i in range(100, 300, 4)}
    examples = [(i, prose(i, 60) + insults.get(i, "")) for i in range(100, 300)]
    labels = [
        *((i, int(i % 4 == 0)) for i, _ in examples),
        (100, 0),
        (0, 0),
        (5, None),
        (None, 1),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, [*examples, *EDGE_CASE_ROWS, (500, prose(0, 80) + " ZZYXING, zzyxer!")]
    )
    scored_rows = (
        ToxicityModel.fit(
            docs_df, create_df_with_conflicting_columns(spark, labels, LABEL_SCHEMA)
        )
        .score(docs_df)
        .collect()
    )

    assert len(scored_rows) == len(examples) + len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in scored_rows if row.score > 0.1} == {
        *range(100, 300, 4),
        500,
    }
    holdout_row = next(row for row in scored_rows if row.doc_id == 500)
    assert holdout_row.score > 0.9 and "zzyx*" in holdout_row.terms
    assert (
        holdout_row.neighbours[0].doc_id % 4 == 0
        and holdout_row.neighbours[0].toxic_share == 1
    )
    assert all(row.neighbours == [] for row in scored_rows if not row.text)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_low_without_toxic_examples(spark, labels):
    docs_df = create_corpus_df(spark, ["some words", "more"])
    model = ToxicityModel.fit(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    assert all(0 <= score < 0.3 for (score,) in rows(model.score(docs_df), "score"))


def test_empty_input_returns_no_rows(spark):
    docs_df = create_corpus_df(spark, [])
    assert (
        rows(
            ToxicityModel.fit(
                docs_df, create_small_df(spark, [(1, 1)], LABEL_SCHEMA)
            ).score(docs_df)
        )
        == []
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data_dir):
    labels_by_id = dict(fetch_rows("SELECT doc_id, toxic FROM labels", large_data_dir))
    scored_rows = rows(
        queries.toxicity_scores(spark, large_data_dir).drop("terms", "neighbours")
    )
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, held_out, *_ in scored_rows
    )
    holdout_rows = [
        (labels_by_id[i], *result)
        for i, held_out, *result in scored_rows
        if held_out and i in labels_by_id
    ]
    confusion_matrix = Counter(
        (label, prediction) for label, _, prediction in holdout_rows
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
    )
    labels, scores, _ = np.array(holdout_rows).T
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.015)
