"""Test GRU gradients and language identification on unseen texts."""

import numpy as np
import pytest

from quadrat.llm import gru, queries
from quadrat.llm.documents import balanced_sample
from quadrat.llm.language import LanguageModel
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    prose,
)
from tests.samples import rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"

# The first two synthetic languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["ab", "bc", "abc"],
    "down": ["ba", "cb", "cba"],
    "ru": ["да", "не", "ту"],
}


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (i, prose(i, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    records += [(100, None, "none"), (101, "123", "digits"), (102, "unlabelled", None)]
    return LanguageModel.fit(
        create_df_with_conflicting_columns(spark, records, LABELLED_SCHEMA), steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(*(w.astype(float) for w in gru.init_weights(3, 2, rng)))
    symbols = np.array([[1, 2], [2, 0], [0, gru.PAD], [1, gru.PAD]])
    labels = rng.integers(2, size=symbols.shape)

    def compute_loss():
        label_probs = np.take_along_axis(
            gru.predict_proba(weights, symbols), labels[None], axis=0
        )[0]
        return -np.log(label_probs)[symbols != gru.PAD].mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, symbols, labels)
    ):
        for index in np.ndindex(*(min(size, 4) for size in param.shape)):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-7
            )


def test_gru_is_bidirectional_and_ignores_padding():
    weights = gru.init_weights(4, 3, np.random.default_rng(2))

    def predict_middle(*symbols):
        return gru.predict_proba(weights, np.array(symbols)[:, None])[:, 1, 0].tolist()

    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, gru.PAD, gru.PAD)


def test_predicts_from_full_text_and_labels_every_byte(spark, model):
    prefix = prose("a", 300, SYLLABLES["up"])
    suffix = prose("b", 900, SYLLABLES["down"])
    docs = create_corpus_df(
        spark,
        [f"{prefix} {suffix}", prose("c", 5, SYLLABLES["ru"]), prefix.upper(), None],
    )
    assert model.languages == ("down", "ru", "up")
    predictions = rows(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [row[1] for row in predictions] == ["down", "ru", "up", "und"]
    assert predictions[0][2] == pytest.approx(0.75, abs=0.05)

    (_, spans), *_, (_, null_text_spans) = rows(model.spans(docs), "doc_id", "spans")
    labels = [span.lang for span in spans for _ in range(span.length)]
    assert null_text_spans == [] and len(labels) == len(prefix) + 1 + len(suffix)
    assert labels[: len(prefix)].count("up") > 0.95 * len(prefix)
    assert labels[len(prefix) :].count("down") > 0.95 * len(suffix)


def test_handles_edge_case_rows(spark, model):
    predictions = rows(
        model.predict(create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "lang_pred",
        "score",
        "key",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [row[:3] for row in predictions if row[1] == "und"] == [
        (i, "und", 0) for i in (0, 1, 2, 3, 6)
    ]
    assert all(0 <= score <= 1 and key == "extra" for *_, score, key in predictions)
    assert rows(model.predict(create_corpus_df(spark, []))) == []


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(create_small_df(spark, [], LABELLED_SCHEMA))
    assert rows(
        model.predict(create_corpus_df(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 30, 'rare', 'usual') AS lang"
    )
    sample = rows(balanced_sample(docs, "lang", 200), "doc_id", "lang", "weight")
    assert rows(balanced_sample(docs.repartition(7), "lang", 200), "doc_id") == [
        row[:1] for row in sample
    ]
    assert [row[1] for row in sample].count("rare") == 30 and 100 < len(sample) <= 200
    assert sum(row[2] for row in sample) == pytest.approx(5000, rel=0.25)


def test_query_meets_held_out_accuracy_threshold(spark, data_dir):
    true_labels = dict(fetch_rows("SELECT doc_id, lang FROM documents", data_dir))
    predictions = rows(queries.language_id(spark, data_dir))
    assert [row[0] for row in predictions] == sorted(true_labels)
    assert (
        np.mean(
            [lang == true_labels[i] for i, held_out, lang, _ in predictions if held_out]
        )
        >= 0.98
    )
