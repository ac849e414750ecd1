"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from quadrat.workspace import as_table, create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_df_with_conflicting_columns, prose
from tests.plans import NESTED_LOOP_OPERATORS, recorded_plans
from tests.samples import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = as_table(stage(spark, docs, ""))
        yield docs


def test_each_stage_produces_expected_output(spark):
    texts = {i: prose(i, 200) for i in range(100, 112)}
    texts[100] += " made.up@example.org"
    records = [(i, f"Shared menu\n{text}", "en", "web", 0) for i, text in texts.items()]
    records += [(200, texts[101].upper(), "en", None, None)]
    records += [(i, text, None, None, None) for i, text in EDGE_CASE_ROWS]
    *stage_outputs, packed = run_stages(
        spark, create_df_with_conflicting_columns(spark, records, SCHEMA)
    )
    assert all(
        docs.columns == corpus_pipeline.DOCUMENT_COLUMNS for docs in stage_outputs
    )
    lang_filtered, line_deduped, doc_deduped, pii_masked = (
        rows(docs) for docs in stage_outputs
    )

    assert set(records) - set(lang_filtered) == {
        r for r in records if r[0] in (0, 1, 2, 3, 6)
    }
    assert len(line_deduped) == len(lang_filtered)
    assert (101, texts[101], "en", "web", len(texts[101])) in line_deduped
    assert {row[0] for row in set(line_deduped) - set(doc_deduped)} == {4, 200, None}
    assert [row[0] for row in set(doc_deduped) - set(pii_masked)] == [100]
    assert len(pii_masked) == len(doc_deduped) and "made.up" not in str(pii_masked)
    assert rows(packed.filter("piece = 0"), "doc_id") == [row[:1] for row in pii_masked]


def test_handles_empty_input(spark):
    assert all(
        docs.isEmpty() for docs in run_stages(spark, create_small_df(spark, [], SCHEMA))
    )


def test_pipeline_retains_most_distinct_documents(spark, data_dir):
    ((distinct_count,),) = fetch_rows(
        "SELECT count(DISTINCT text) FROM documents", data_dir
    )
    with recorded_plans() as plans:
        packed = corpus_pipeline.run(spark, data_dir)
    assert 0.85 * distinct_count < packed.filter("piece = 0").count() <= distinct_count
    assert not plans.count_of(*NESTED_LOOP_OPERATORS)
