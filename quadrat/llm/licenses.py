"""Detect licences by matching digests of normalised text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.documents import let, row_key, text_or_empty
from quadrat.llm.license_texts import iter_license_texts
from quadrat.operators.skew import broadcast_or_salted_join, repartition_small_input
from quadrat.workspace import as_table, create_small_df

LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ :]*(?:\(c\)|[©\[<{]|\d{4})|©|\(c\) *(?:\d{4}|copyright)).*"
)
RIGHTS_RESERVED_PATTERN = r"(?:\n[^\p{L}\p{N}]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"

# Equivalent spellings from the SPDX matching guidelines, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with the licences detected in its text.

    ``known_licenses`` has ``license_id`` and ``text`` and defaults to ``load_builtin_licenses``.
    Matching ignores case, whitespace, punctuation, list markers, copyright lines and spelling
    variants. The result has ``doc_id`` and

    * ``text_digest``: the SHA-256 of the full normalised text;
    * ``license_id``: the licence matching the full text, or null;
    * ``licenses``: the sorted licences matching the full text or a complete paragraph or line.

    Null and empty texts match nothing, and texts are never truncated. If two known licences have
    the same normalised text, the smallest identifier is used. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    known_licenses = (
        load_builtin_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key(), "text"
    )
    segments = texts.select(
        "row_key", F.posexplode_outer(_extract_segments()).alias("position", "unit")
    )
    digests = segments.select(
        "row_key", F.expr("position = 0 AS entire"), _digest(F.col("unit"))
    )
    matched = broadcast_or_salted_join(
        digests, as_table(compute_license_digests(known_licenses)), ["digest"], "left"
    )
    doc_licenses = (
        matched.filter("entire OR license_id IS NOT NULL")
        .groupBy("row_key")
        .agg(
            F.expr("int(count_if(entire)) AS copies"),
            F.expr("min(digest) FILTER (WHERE entire) AS text_digest"),
            F.expr("min(license_id) FILTER (WHERE entire) AS license_id"),
            F.expr("sort_array(collect_set(license_id)) AS licenses"),
        )
    )
    restore_duplicates_expr = "explode(array_repeat(row_key.doc_id, copies)) AS doc_id"
    return doc_licenses.selectExpr(
        restore_duplicates_expr, "text_digest", "license_id", "licenses"
    )


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load full texts of short licences, plus one-sentence notices for both short and long ones."""
    return create_small_df(
        spark, iter_license_texts(), "license_id string, text string"
    )


def compute_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Return each distinct ``digest`` of the normalised licence texts with its ``license_id``."""
    normalised = known_licenses.select(
        "license_id", _remove_newlines(_normalise_lines()).alias("unit")
    )
    valid = normalised.filter("unit != '' AND license_id IS NOT NULL")
    return valid.groupBy(_digest(F.col("unit"))).agg(
        F.min("license_id").alias("license_id")
    )


def _normalise_lines() -> Column:
    """Normalise the text to lowercase letters and digits, preserving line breaks."""
    lowercased = F.replace(F.lower(text_or_empty()), F.lit("&"), F.lit("and"))
    stripped = F.regexp_replace(
        lowercased,
        f"{LINE_PREFIX_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}{RIGHTS_RESERVED_PATTERN}|{LIST_MARKER_PATTERN})",
        "",
    )
    return F.regexp_replace(
        F.replace(stripped, F.lit(" ")), NON_ALPHANUMERIC_PATTERN, ""
    )


def _extract_segments() -> Column:
    """Return the full normalised text followed by its paragraphs and lines, deduplicated."""

    def split_segments(lines: Column) -> Column:
        paragraphs = F.transform(F.split(lines, "\n\n+"), _remove_newlines)
        return F.array_distinct(
            F.concat(F.array(_remove_newlines(lines)), paragraphs, F.split(lines, "\n"))
        )

    return let(_normalise_lines(), split_segments)


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(segment: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        segment = F.replace(segment, F.lit(variant), F.lit(canonical))
    return F.sha2(segment, 256).alias("digest")
