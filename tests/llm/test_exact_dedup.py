"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quadrat.llm import queries
from quadrat.llm.documents import hash128
from quadrat.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
)
from tests.plans import PYTHON_OPERATORS, recorded_plans
from tests.samples import rows

RECORDS = [
    *EDGE_CASE_ROWS,
    (20, "two\n\tWORDS\r"),
    (21, "two WORDS"),
    (22, "two words "),
    (23, " "),
]


def expected_groups(records):
    normalised = [
        (i, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for i, text in records
    ]
    for i, text in normalised:
        group = [j for j, other_text in normalised if other_text == text]
        keep_id = min((j for j in group if j is not None), default=None)
        yield i, keep_id, len(group), i == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            queries.exact_dedup(spark, data_dir), queries.EXACT_DEDUP_SQL, data_dir
        )
    assert not plans.count_of(*PYTHON_OPERATORS)


@pytest.mark.parametrize(
    "content_hash", [hash128, lambda content: F.length(content) % 2]
)
def test_handles_edge_case_rows_and_hash_collisions(spark, any_size, content_hash):
    actual = find_exact_duplicates(
        create_df_with_conflicting_columns(spark, RECORDS), content_hash
    )
    assert rows(actual) == sort_records(expected_groups(RECORDS))


def test_keeps_one_row_per_duplicate_group(spark):
    docs = create_df_with_conflicting_columns(spark, RECORDS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    groups = {
        (keep_id, digest) for _, keep_id, _, _, digest in expected_groups(RECORDS)
    }
    assert rows(deduplicated, "doc_id") == sort_records(
        (keep_id,) for keep_id, _ in groups
    )


def test_handles_empty_input(spark):
    assert rows(find_exact_duplicates(create_corpus_df(spark, []))) == []
