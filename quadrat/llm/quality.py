"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Labelled documents are split into a set that proposes cutoffs and a set that tests them, as in
Angelopoulos et al., "Learn then Test" (2021). With probability ``confidence``, no stratum's
selected cutoffs reject more than ``max_false_rejection`` of its good documents, assuming they
follow the same distribution as the labelled ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.llm.batches import (
    TextParts,
    with_arrow_columns,
    flatten_parts,
    split_words,
)
from quadrat.llm.documents import WORD_PATTERN, text_or_empty
from quadrat.operators.skew import broadcast_or_salted_join, repartition_small_input
from quadrat.workspace import as_table

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
COUNT_COLUMNS = [*BASE_COUNT_COLUMNS, "n_lines", "n_upper_words", "n_letterless_words"]
BASE_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a ratio from 0 to 1, where higher means lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "upper_case_words": "try_divide(n_upper_words, n_words)",
    "letterless_words": "try_divide(n_letterless_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
CUTOFF_STEPS = 200

# Cost of rejecting a good document relative to keeping a bad one. Each cost yields one proposal,
# from conservative to aggressive.
FALSE_REJECTION_COSTS = (100, 10, 1)
PROPOSAL_SPLIT_MODULUS = 3


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per document with its counts, ``kept`` flag and ``failed_rules``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; null labels are ignored.
    A text of under 20 words, null included, or with over 30% of its words in repeated passages is
    marked ``base_failed`` and never kept. The guarantee applies to the remaining documents, and
    ``risk_bound`` reports the bound for each. A null stratum is treated as its own stratum. If
    there are too few labels to certify any cutoffs, none apply and the bound is 0.

    A ratio equal to its cutoff passes. Texts are never truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    metrics = as_table(compute_quality_metrics(docs, stratum))
    cutoffs = as_table(
        calibrate_cutoffs(metrics, labels, max_false_rejection, confidence)
    )
    joined = broadcast_or_salted_join(metrics, cutoffs, ["stratum"], "left")
    return joined.withColumn("failed_rules", _get_failed_rules()).select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        F.expr("NOT base_failed AND size(failed_rules) = 0 AS kept"),
        "failed_rules",
        F.expr("coalesce(risk_bound, 0D) AS risk_bound"),
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each text, with ``doc_id``, ``stratum`` and ``base_failed``.

    The stratum is wrapped in a struct to make it a null-safe join key.
    """
    stratum_key = F.struct(F.col(stratum).alias("name")).alias("stratum")
    texts = docs.select(
        "doc_id", stratum_key, F.xxhash64("text").alias("text_hash"), "text"
    )
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = with_arrow_columns(
        repartition_small_input(texts), text_or_empty(), _compute_text_counts, schema
    )
    return counts.drop("text").withColumn("base_failed", F.expr(BASE_FAILED_SQL))


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select the certified ``cutoffs`` with the fewest errors for each ``stratum``.

    The returned ``risk_bound`` is exact and Bonferroni-corrected over all strata and proposals, so
    it remains valid after selection. Duplicate texts count as a single observation, which is good
    if any copy is labelled good.
    """
    doc_labels = labels.where("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("bool_or(int(quality) = 1) AS good"))
    examples = as_table(
        metrics.where("NOT base_failed")
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_hash", *COUNT_COLUMNS)
        .agg(F.bool_or("good").alias("good"))
    )
    in_proposal_split = F.pmod("text_hash", F.lit(PROPOSAL_SPLIT_MODULUS)) == 0
    proposals = as_table(_propose_cutoffs(examples.where(in_proposal_split)))
    test_results = as_table(
        broadcast_or_salted_join(
            examples.where(~in_proposal_split), proposals, ["stratum"]
        )
        .withColumn("rejected", F.size(_get_failed_rules()) > 0)
        .groupBy("stratum", "cutoffs")
        .agg(
            F.expr("count_if(good) AS good"),
            F.expr("count_if(good AND rejected) AS good_rejected"),
            F.expr("count_if(good = rejected) AS errors"),
        )
    )
    alpha = (1 - confidence) / max(test_results.count(), 1)

    def compute_risk_bounds(counts: pa.StructArray) -> dict[str, list[float]]:
        rows = counts.to_pylist()
        return {
            "risk_bound": [binomial_upper_bound(*row.values(), alpha) for row in rows]
        }

    with_bounds = with_arrow_columns(
        test_results,
        F.struct("good_rejected", "good"),
        compute_risk_bounds,
        "risk_bound double",
    )
    certified = with_bounds.where(F.col("risk_bound") <= max_false_rejection)
    best = F.min(F.struct("errors", "risk_bound", "cutoffs")).alias("best")
    return (
        certified.groupBy("stratum")
        .agg(best)
        .select("stratum", "best.*")
        .drop("errors")
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binom = np.concatenate([[0.0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))])
    low, high = 0.0, 1.0
    while high - low > 1e-14:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Return each stratum's distinct candidate ``cutoffs``, fitted per stratum and on pooled data.

    A bad document counts only towards the rule it violates most. Otherwise a weaker rule would
    risk rejecting good documents to catch bad ones that another rule already rejects.
    """
    levels_sql = ", ".join(
        f"'{rule}', ceil({CUTOFF_STEPS} * ({sql}))" for rule, sql in RULES.items()
    )
    unpivot_sql = f"stack({len(RULES)}, {levels_sql}) AS (rule, level)"
    histogram = (
        examples.selectExpr(
            "stratum",
            "good",
            f"{_most_violated_rule_sql(examples)} AS fault",
            unpivot_sql,
        )
        .where("good OR rule = fault")
        .groupingSets(
            [["stratum", "rule", "level"], ["rule", "level"]],
            "stratum",
            "rule",
            "level",
        )
        .agg(F.expr("count_if(good) AS good"), F.expr("count_if(NOT good) AS bad"))
    )
    # Accumulate the gain from rejecting each level and all levels above it. The cutoff is the
    # midpoint between that level and the next lower one.
    level_window = Window.partitionBy("stratum", "cost", "rule").orderBy(
        F.desc("level")
    )
    candidates = histogram.withColumn(
        "cost", F.explode(F.lit(list(FALSE_REJECTION_COSTS)))
    ).select(
        "*",
        F.sum(F.expr("bad - cost * good")).over(level_window).alias("gain"),
        (
            (F.col("level") + F.lead("level").over(level_window) - 1) / 2 / CUTOFF_STEPS
        ).alias("cutoff"),
    )
    best_cutoffs = [
        F.expr(
            f"max(if(rule = '{rule}' AND gain > 0, (gain, cutoff), NULL)).cutoff AS {rule}"
        )
        for rule in RULES
    ]
    fitted = (
        candidates.groupBy("stratum", "cost")
        .agg(F.struct(*best_cutoffs).alias("cutoffs"))
        .drop("cost")
    )
    fitted = as_table(fitted)
    per_stratum = fitted.where("stratum IS NOT NULL")
    pooled = [
        F.struct(*(F.lit(cutoffs[rule]).cast("double").alias(rule) for rule in RULES))
        for _, cutoffs in fitted.where("stratum IS NULL").collect()
    ]
    return per_stratum.select(
        "stratum", F.explode(F.array("cutoffs", *pooled)).alias("cutoffs")
    ).distinct()


def _most_violated_rule_sql(examples: DataFrame) -> str:
    """Build SQL that selects the rule with the highest z-score relative to the good examples."""
    moments = (
        f"(nvl(avg({sql}), 0), nvl(stddev_pop({sql}), 0))" for sql in RULES.values()
    )
    baseline_stats = examples.where("good").selectExpr(*moments).collect()[0]
    z_scores = (
        f"(({sql} - {mean!r}D) / {sd + 1 / CUTOFF_STEPS!r}D AS z, '{rule}' AS rule)"
        for (rule, sql), (mean, sd) in zip(RULES.items(), baseline_stats)
    )
    return f"greatest({', '.join(z_scores)}).rule"


def _get_failed_rules() -> Column:
    checks = (
        f"if({sql} > cutoffs.{rule}, '{rule}', NULL)" for rule, sql in RULES.items()
    )
    return F.array_compact(F.array(*map(F.expr, checks)))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's counts, evaluating word properties once per distinct word in a slice."""
    words = split_words(texts)
    lines = flatten_parts(pc.split_pattern(texts, "\n"))

    def count_per_text(
        parts: TextParts, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parts.rows, weights, len(texts)).astype(np.int64)

    def sum_over_words(values: pa.Array) -> np.ndarray:
        return count_per_text(words, np.asarray(values)[words.codes])

    has_word = np.asarray(pc.match_substring_regex(lines.distinct, WORD_PATTERN))[
        lines.codes
    ]
    is_duplicate = pd.Index(_encode_parts_per_text(lines)).duplicated()
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": count_per_text(words),
        "word_chars": sum_over_words(pc.utf8_length(words.distinct)),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes]
        ),
        "n_dup_lines": count_per_text(lines, has_word & is_duplicate),
        "n_repeat_words": count_per_text(words, _in_repeated_window(words)),
        "n_lines": count_per_text(lines, has_word),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.distinct)),
        "n_letterless_words": sum_over_words(
            pc.match_substring_regex(words.distinct, r"^\P{L}*$")
        ),
    }


def _encode_parts_per_text(parts: TextParts) -> np.ndarray:
    """Encode each distinct (text, part) pair as a unique integer."""
    return parts.rows * len(parts.distinct) + parts.codes


def _in_repeated_window(words: TextParts) -> np.ndarray:
    """Return a mask of the words covered by an 8-word window that repeats within its text.

    Windows of 2, 4 and 8 words get collision-free ids built from the ids of their two halves.
    A window that occurs once is pruned, since it cannot be part of a longer repeated window.
    """
    starts = np.flatnonzero(words.rows[1:] == words.rows[:-1])
    width = 2
    keys = (
        _encode_parts_per_text(words)[starts] * len(words.distinct)
        + words.codes[starts + 1]
    )
    while True:
        window_ids = pd.factorize(keys)[0]
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        if width == WINDOW_WORDS:
            break
        id_by_start = np.full(len(words.rows) + width, -1)
        id_by_start[starts] = window_ids[is_repeated]
        starts = starts[id_by_start[starts + width] >= 0]
        keys = id_by_start[starts] * len(id_by_start) + id_by_start[starts + width]
        width *= 2
    covered = np.zeros(len(words.rows), bool)
    for offset in range(WINDOW_WORDS):
        covered[starts + offset] = True
    return covered
