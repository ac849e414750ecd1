"""Test quality counts against a Python reference and check the false rejection rate bound."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.llm import quality, queries
from quadrat.llm.quality import BASE_COUNT_COLUMNS, assess_quality, binomial_upper_bound
from quadrat.workspace import create_small_df
from tests.comparison import assert_matches_sql, fetch_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    sort_records,
    prose,
    split_words,
)
from tests.samples import rows

STRATIFIED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a " * 5, "a b ", "é#\n", "\n", " \x0b", "\u00a0"]))
    )
)
def test_counts_do_not_leak_between_adjacent_texts(fragments):
    texts = ["cut off", *map("".join, fragments), ""]
    counts = quality._compute_text_counts(pa.array(texts)[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(base_counts, texts[1:])
    )


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 40), (17, 500)])
def test_binomial_tail_at_upper_bound_equals_error_rate(failures, trials):
    p = binomial_upper_bound(failures, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.01)
    assert binomial_upper_bound(0, 0, 0.01) == binomial_upper_bound(5, 5, 0.01) == 1


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    """Good 'code' has as many symbols as bad prose, and 'rare' has too few labels to certify."""
    rng = random.Random(1)
    records, ground_truth = [], {}
    strata = [("prose", 2400, 5), ("code", 2400, 40), (None, 2400, 5), ("rare", 60, 5)]
    for lang, size, mean_symbols in strata:
        for i in range(len(records), len(records) + size):
            ground_truth[i] = lang, (good := rng.random() < 0.7)
            symbol_count = max(
                0, round(rng.gauss(mean_symbols if good else mean_symbols + 30, 5))
            )
            records.append((i, prose(i, 30) + "#" * symbol_count, lang))
    labels_df = create_small_df(
        spark,
        [(i, int(good)) for i, (_, good) in ground_truth.items() if i % 2],
        LABEL_SCHEMA,
    )
    assessed_df = assess_quality(
        create_small_df(spark, records, STRATIFIED_SCHEMA), labels_df
    )
    results = rows(assessed_df, "doc_id", "kept", "risk_bound")
    holdout_counts = Counter(
        (*ground_truth[i], is_kept) for i, is_kept, _ in results if i % 2 == 0
    )
    bounds = {ground_truth[i][0]: bound for i, _, bound in results}

    for lang in ("prose", "code", None):
        good = holdout_counts[lang, True, False] + holdout_counts[lang, True, True]
        assert holdout_counts[lang, True, False] / good <= bounds[lang] <= 0.05
        assert (
            holdout_counts[lang, False, False] > 9 * holdout_counts[lang, False, True]
        )
    assert (
        bounds["rare"]
        == holdout_counts["rare", True, False]
        == holdout_counts["rare", False, False]
        == 0
    )


def test_handles_edge_case_rows_and_labels(spark, any_size):
    docs_df = create_df_with_conflicting_columns(
        spark, [(*record, None) for record in EDGE_CASE_ROWS], STRATIFIED_SCHEMA
    )
    labels_df = create_df_with_conflicting_columns(
        spark, [(10, 1), (10, 0), (9, None), (None, 0), (99, 1)], LABEL_SCHEMA
    )
    expected = [(i, *base_counts(text), i != 10, i == 10) for i, text in EDGE_CASE_ROWS]
    actual = rows(
        assess_quality(docs_df, labels_df),
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert actual == sort_records(expected)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_small_df(spark, [], STRATIFIED_SCHEMA)
    labels_df = create_small_df(spark, [], LABEL_SCHEMA)
    assert rows(assess_quality(docs_df, labels_df)) == []


def test_standard_table_counts_match_sql(spark, data_dir):
    counts_df = queries.quality_rules(spark, data_dir).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts_df, queries.QUALITY_COUNTS_SQL, data_dir)


def test_rejects_low_quality_and_keeps_good_documents(spark, large_data_dir):
    labels = dict(fetch_rows("SELECT doc_id, quality = 1 FROM labels", large_data_dir))
    assessed_df = queries.quality_rules(spark, large_data_dir)
    results = rows(assessed_df.filter("NOT base_failed"), "doc_id", "kept")
    confusion_matrix = Counter(
        (labels[i], is_kept) for i, is_kept in results if i in labels
    )
    assert confusion_matrix[True, False] < 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.1 * confusion_matrix[False, False]
