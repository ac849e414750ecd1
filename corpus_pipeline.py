"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return exactly ``DOCUMENT_COLUMNS``, with ``n_chars`` kept in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.language import LETTER_PATTERN, LanguageModel
from quadrat.llm.line_dedup import drop_frequent_lines
from quadrat.llm.queries import held_out, build_packing_plan, get_surrogate_secret
from quadrat.llm.simhash import drop_near_duplicates
from quadrat.llm.surrogates import replace_personal_data
from quadrat.plans.tables import Tables
from quadrat.workspace import as_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Low enough to keep a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    The model is trained on ``docs``. If none are labelled, every document with a letter is kept.
    """
    model = LanguageModel.fit(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(DOCUMENT_COLUMNS)
    identified_df = model.predict(docs).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return identified_df.select(DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. This may leave a document empty."""
    return _recompute_n_chars(drop_frequent_lines(docs, min_documents=10))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each group of near duplicates to a single row, keeping the smallest id."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped."""
    return _recompute_n_chars(replace_personal_data(docs, get_surrogate_secret(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", disguise_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, saving each result in the shared directory."""
    docs = Tables(spark, sf_dir).raw("documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
