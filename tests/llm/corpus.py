"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.workspace import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Output and intermediate column names used by the operators, plus some edge-case names.
CONFLICTING_COLUMN_NAMES = (
    """row_key hash content count keep_id kept fingerprint component mask key ids piece
    length offset sequence_id score lang_pred terms neighbours entities kind entity seed place
    n_lines n_dropped n_words stratum position line batch unit digest weight
    positive _size""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def prose(seed: object, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate seeded random text with twelve words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two  WORDS ",
    "12 34 -- !!",
    "ÄÖ İstanbul ΟΔΟΣ e\u0301 \u00a0no\u00a0break \u2028 \x85 \x1c \x00 nul",
    "漢字かな 😀👍🏽 it's we'll <|endoftext|> <|startoftext|>x",
    "x" * 30_000,
    prose("long", 40_000),
]

# The edge-case texts, plus a duplicate row, a duplicate text with a negative ID, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "One"),
    (-7, "One"),
    (None, "One"),
    (None, "nameless"),
]


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def create_df_with_conflicting_columns(
    spark: SparkSession, records: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``records`` with extra columns to test for name collisions."""
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMN_NAMES, "with.dot", "with space"]
    }
    return create_small_df(spark, records, schema).withColumns(extra_columns)


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls last, matching the order of ``tests.samples.rows``."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])
