"""Test line deduplication against a pure-Python reference, and compaction of its sorted runs."""

from collections import Counter
from unittest import mock

import pytest

from quadrat.llm import queries
from quadrat.llm.documents import ASCII_WHITESPACE
from quadrat.llm.line_dedup import LineHashStore, Run, drop_frequent_lines, hash_lines
from quadrat.workspace import create_small_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_lower,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
)
from tests.plans import PYTHON_OPERATORS, recorded_plans
from tests.samples import rows


def expected_texts(records, min_documents):
    def normalise(line):
        return ascii_lower(line.strip(ASCII_WHITESPACE))

    doc_freq = Counter(
        k
        for _, text in set(records)
        for k in set(map(normalise, (text or "").split("\n")))
    )
    for i, text in records:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if not normalise(line) or doc_freq[normalise(line)] < min_documents
        ]
        yield i, text if retained == lines else "\n".join(retained), len(lines), len(
            lines
        ) - len(retained)


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            queries.line_dedup(spark, data_dir), queries.LINE_DEDUP_SQL, data_dir
        )
    assert not plans.count_of(*PYTHON_OPERATORS)


def test_handles_edge_case_rows(spark, any_size):
    records = [
        *EDGE_CASE_ROWS,
        (20, "Menu\n\nbody\n MENU\r\n"),
        (21, "\tmenu\nÄ\nonce\nonce\nonce"),
        (22, "ä\n" + "menu\nown\n" * 20_000),
        (23, "Ä\n\u00a0menu"),
        *[(24, "same row")] * 3,
    ]
    docs = create_df_with_conflicting_columns(spark, records)
    cleaned = drop_frequent_lines(docs, min_documents=3)
    assert cleaned.columns == docs.columns
    actual = rows(cleaned, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == sort_records(expected_texts(records, 3))


def test_handles_empty_input(spark):
    assert rows(drop_frequent_lines(create_corpus_df(spark, []))) == []


def test_line_counts_accumulate_across_batches(spark, tmp_path):
    def clean_batch(batch_id, text):
        store = LineHashStore(spark, str(tmp_path), buckets=3, min_documents=3)
        return rows(
            store.clean(
                create_small_df(spark, [(batch_id, text)], DOCUMENT_SCHEMA), batch_id
            ),
            "text",
        )

    assert clean_batch(0, "menu\na") == [("menu\na",)]
    assert clean_batch(1, "menu\nb") == clean_batch(1, "menu\nb") == [("menu\nb",)]
    assert clean_batch(2, "menu\na") == [("a",)]
    assert clean_batch(3, "a\nmenu\nb") == [("b",)]

    store = LineHashStore(spark, str(tmp_path), buckets=3, min_documents=3)
    assert store.runs() == [Run(level=2, first=0, last=3)]
    assert len(store.unused_folders()) == 6
    assert rows(spark.read.parquet(str(tmp_path / "run_2_0_3")), "documents") == [
        (2,),
        (3,),
        (4,),
    ]


def test_merges_batch_without_shuffling_sorted_runs(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=4, min_documents=1, fan_in=3)
    store.add(hash_lines(create_corpus_df(spark, map(str, range(200)))), 0)
    for file in (tmp_path / "run_0_0_0").glob("*.parquet"):
        hashes = [row.hash for row in spark.read.parquet(str(file)).collect()]
        assert hashes == sorted(hashes)
    with recorded_plans() as plans:
        store.add(hash_lines(create_corpus_df(spark, map(str, range(190, 210)))), 1)
    assert plans.count_of("SortMergeJoin") == plans.count_of("LeftAnti") == 1
    assert plans.count_of("Bucketed: true") == 1
    assert spark.read.parquet(str(tmp_path / "run_0_1_1")).count() == 10


def test_retry_recovers_from_failure_before_compaction(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=2, min_documents=3)
    line_hashes = hash_lines(create_corpus_df(spark, ["menu"]))
    store.add(line_hashes, 0)
    with mock.patch.object(LineHashStore, "_compact", side_effect=RuntimeError):
        with pytest.raises(RuntimeError):
            store.add(line_hashes, 1)
    store.add(line_hashes, 1)
    assert store.runs() == [Run(1, 0, 1)] and store.frequent().isEmpty()
