"""Queries that apply the corpus operators to a directory's ``documents`` and ``labels`` tables.

Each query takes ``(spark, data_dir)``. The SQL constants are the equivalent DuckDB queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.bpe import BytePairCodec
from quadrat.llm.documents import text_or_empty
from quadrat.llm.exact_dedup import find_exact_duplicates
from quadrat.llm.language import LanguageModel
from quadrat.llm.licenses import scan_licenses
from quadrat.llm.line_dedup import drop_frequent_lines
from quadrat.llm.packing import SequenceCapacity, split_into_pieces, pack_pieces
from quadrat.llm.quality import assess_quality
from quadrat.llm.simhash import find_near_duplicates
from quadrat.llm.surrogates import replace_personal_data
from quadrat.llm.tokens import (
    ID_BYTES,
    bpe_decode,
    bpe_encode,
    read_tokenizer,
    tokenize,
)
from quadrat.llm.toxicity import ToxicityModel
from quadrat.plans.tables import Tables

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048

# Set your own secret for real data: anyone can reproduce surrogates generated with the default.
SURROGATE_SECRET_CONF_KEY = "spark.quadrat.surrogateSecret"
PUBLIC_SURROGATE_SECRET = "quadrat"

QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

EXACT_DEDUP_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM squeezed
WINDOW same AS (PARTITION BY content)
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM marked
GROUP BY doc_id
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's counts and check them against cutoffs certified for its language."""
    return assess_quality(
        _read_documents(spark, data_dir), Tables(spark, data_dir).raw("labels")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates."""
    pseudonymised = replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_secret(spark)
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the held-out split."""
    docs = _read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~held_out()))
    return model.predict(docs).select("doc_id", held_out(), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability from its neighbours in the training split."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, Tables(spark, data_dir).raw("labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out(), "score", predicted, "terms", "neighbours"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ``doc_id`` with the same whitespace-normalised text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of 3-word shingles and cluster within Hamming distance 3."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match known licences against each document's full text, paragraphs and lines."""
    return scan_licenses(_read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and of the decoded text."""
    codec = BytePairCodec(read_tokenizer("byte_bpe_50k.json"))
    encoded = bpe_encode(_read_documents(spark, data_dir), codec).select(
        "doc_id", "ids"
    )
    return bpe_decode(encoded, codec).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and cleaned-text digests."""
    cleaned = drop_frequent_lines(_read_documents(spark, data_dir), min_documents=10)
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    encoded = tokenize(
        docs.select("doc_id", "text"), read_tokenizer("word_bpe_49k.json")
    )
    pieces = split_into_pieces(encoded, SEQUENCE_TOKENS, end_id=0).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), SequenceCapacity(SEQUENCE_TOKENS))


def held_out() -> Column:
    """Return a boolean column flagging the third of the documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Read the surrogate secret from the session config, falling back to the public default."""
    return spark.conf.get(SURROGATE_SECRET_CONF_KEY, PUBLIC_SURROGATE_SECRET).encode()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).raw("documents")
