"""Pseudonymise PII with keyed, format-preserving surrogates, using DataFrame functions only."""

from __future__ import annotations

import hashlib
import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.documents import join_on_row_key, let, make_temp_column_name
from quadrat.llm.entities import (
    GIVEN_NAMES,
    NamePools,
    find_mentions,
    build_mention_pattern,
)
from quadrat.operators.skew import broadcast_or_salted_join, repartition_small_input
from quadrat.workspace import as_table, create_small_df

# After this many collisions, treat the entity's format as saturated and allow a longer surrogate.
SAME_LENGTH_ATTEMPTS = 3
MAX_ATTEMPTS = 40

# Each character's replacement is sampled from the alphabet of the first class it matches.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלמנספקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{L}": string.ascii_lowercase,
}
ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"

# Suffixes to preserve: an e-mail's top-level domain, or a surname's gendered ending.
SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": "(?<=..)(?:[оеё]ва?|ина?|ский|ская|[οόηήαά]ς|ου)$",
}


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``, listing each mention's kind and surrogate.

    Covers e-mail addresses, phone, card, bank account and social security numbers, IP addresses,
    credentials and people's names. The mapping from entities to surrogates is one-to-one across
    the corpus. A guessed original value cannot be verified without ``key``.
    The extracted mentions remain stored in the shared directory until the application ends.

    Texts are never truncated. Those without mentions are unchanged, including null and empty ones.
    Null ids and duplicate rows are preserved, other columns pass through, and empty input gives
    empty output.
    """
    mentions = as_table(find_mentions(repartition_small_input(docs), given_names))
    surrogates = assign_surrogates(mentions.select("kind", "entity"), key, given_names)
    replacement = F.concat("lead", _match_formatting(F.col("body"), F.col("surrogate")))
    edit = F.struct("place", "kind", replacement.alias("surrogate"))
    edits_col = make_temp_column_name()
    edits_by_doc = (
        broadcast_or_salted_join(mentions, surrogates, ["kind", "entity"])
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(edit)).alias(edits_col))
    )
    text = F.col("text")
    segments = F.split(text, build_mention_pattern(text, given_names))
    interleaved = F.zip_with(
        segments,
        F.col(edits_col).surrogate,
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    entities = F.transform(edits_col, lambda entry: entry.dropFields("place"))
    output_columns = {
        "text": F.when(F.col(edits_col).isNull(), text).otherwise(
            F.array_join(interleaved, "")
        ),
        "entities": F.coalesce(entities, F.array()),
    }
    return (
        join_on_row_key(docs, edits_by_doc).withColumns(output_columns).drop(edits_col)
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    Known given names are permuted within their pool. For every other entity, keyed candidates are
    generated until one is neither an original value nor already assigned. If several entities get
    the same candidate, the first in sort order keeps it.
    """
    originals = as_table(entities.distinct())
    name_mapping = _build_name_mapping(entities.sparkSession, key, given_names)
    assigned = [name_mapping.join(originals, ["kind", "entity"], "left_semi")]
    pending = originals.join(name_mapping, ["kind", "entity"], "left_anti")
    reserved = originals.select(F.lower("entity").alias("surrogate")).union(
        name_mapping.select("surrogate")
    )
    for attempt in range(MAX_ATTEMPTS):
        message = F.concat_ws(":", F.lit(attempt), "kind", "entity")
        candidates = pending.withColumn("seed", _hmac_sha256(key, message)).select(
            "kind",
            "entity",
            F.explode(F.array(_generate_candidate(attempt))).alias("surrogate"),
        )
        accepted = as_table(
            candidates.join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("kind", "entity")).alias("winner"))
            .select("winner.*", "surrogate")
        )
        assigned.append(accepted)
        if accepted.count() == pending.count():
            return as_table(reduce(DataFrame.unionByName, assigned))
        reserved = reserved.union(accepted.select("surrogate"))
        pending = as_table(pending.join(accepted, ["kind", "entity"], "left_anti"))
    raise RuntimeError(
        "The corpus holds nearly every value of one format, so none is left free"
    )


def _build_name_mapping(
    spark: SparkSession, key: bytes, given_names: NamePools
) -> DataFrame:
    """Map each name to the next in its pool by HMAC order, so none maps to itself or is reused."""
    rows = []
    for pool in given_names.values():
        names = sorted(
            map(str.lower, pool), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        name_pairs = zip(names, names[1:] + names[:1])
        rows += [("name", old, new) for old, new in name_pairs if old != new]
    if len({old for _, old, _ in rows}) < len(rows):
        raise ValueError("A given name may be listed only once")
    return create_small_df(spark, rows, "kind string, entity string, surrogate string")


def _hmac_sha256(key: bytes, message: Column) -> Column:
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _generate_candidate(attempt: int) -> Column:
    """Generate a lower-case candidate from ``seed`` that matches the entity's kind and format."""
    kind, entity = F.col("kind"), F.lower("entity")
    extra_chars = max(attempt + 1 - SAME_LENGTH_ATTEMPTS, 0)
    suffix = F.coalesce(
        *(
            F.when(kind == k, F.regexp_extract(entity, pattern, 0))
            for k, pattern in SUFFIX_PATTERNS.items()
        ),
        F.lit(""),
    )
    stem = F.left(entity, F.length(entity) - F.length(suffix))
    padded_stem = F.concat(
        F.repeat(F.regexp_extract(stem, ALPHANUMERIC_PATTERN, 0), extra_chars), stem
    )
    stem = F.when(kind.isin("email", "name", "secret", "phone"), padded_stem).otherwise(
        stem
    )
    is_hex = (kind == "ipv6") | ((kind == "secret") & entity.rlike("^[0-9a-f]+$"))
    country = F.left(entity, F.lit(2))
    issuer = F.left(entity, F.lit(1))

    def apply_format_rules(randomised: Column) -> Column:
        middle_digits = F.substring(randomised, 2, F.length(randomised) - 2)
        return (
            F.when(kind == "card", _append_luhn_digit(F.concat(issuer, middle_digits)))
            .when(kind == "iban", _build_iban(country, F.substring(randomised, 5, 34)))
            .when(
                kind.isin("phone", "ssn"),
                F.overlay(randomised, _random_char("234578", F.lit(-1)), 1),
            )
            .otherwise(F.concat(randomised, suffix))
        )

    address = _generate_ipv4(entity, same_widths=not extra_chars)
    return F.when(kind == "ipv4", address).otherwise(
        let(_randomise_chars(stem, is_hex), apply_format_rules)
    )


def _random_index(num_choices: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64("seed", position), num_choices).cast("int")


def _random_char(alphabet: Column | str, position: Column) -> Column:
    return F.substring(
        F.lit(alphabet), _random_index(F.length(F.lit(alphabet)), position) + 1, 1
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _randomise_chars(text: Column, hex_condition: Column) -> Column:
    """Replace each digit, vowel and consonant with a random one of the same class and script."""

    def get_alphabet(character: Column, is_hex: Column) -> Column:
        class_alphabets = [
            F.when(character.rlike(pattern), letters)
            for pattern, letters in ALPHABETS.items()
        ]
        return F.coalesce(
            F.when(is_hex & character.rlike("[a-f]"), "abcdef"),
            *class_alphabets,
            character,
        )

    def get_alphabets(is_hex: Column) -> Column:
        return F.transform(
            _split_chars(text), lambda character: get_alphabet(character, is_hex)
        )

    return F.array_join(
        F.transform(let(hex_condition, get_alphabets), _random_char), ""
    )


def _generate_ipv4(address: Column, same_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        low, count = (
            F.lit(by_width)[F.length(original) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (
            low + _random_index(count, position)
            if same_widths
            else 1 + _random_index(F.lit(254), position)
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _append_luhn_digit(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = _split_chars(F.reverse(digits)).cast("array<int>")
    values = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 0, doubled[d]).otherwise(d)
    )
    return F.concat(
        digits,
        F.pmod(-F.aggregate(values, F.lit(0), lambda acc, x: acc + x), F.lit(10)),
    )


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_chars(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _match_formatting(original: Column, surrogate: Column) -> Column:
    """Copy the case of ``original`` to the surrogate, and its separators if the latter has none."""
    token_pattern = F.lit(rf"{SEPARATOR_PATTERN}*+{ALPHANUMERIC_PATTERN}")
    tokens = [
        F.regexp_extract_all(text, token_pattern, 0) for text in (original, surrogate)
    ]

    def format_token(old: Column, new: Column, has_separators: Column) -> Column:
        template = F.when(has_separators, new).otherwise(old)
        letter = F.right(new, F.lit(1))
        cased = F.when(old.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)
        return F.concat_ws("", F.left(template, F.length(template) - 1), cased)

    def format_tokens(has_separators: Column) -> Column:
        return F.zip_with(
            *tokens, lambda old, new: format_token(old, new, has_separators)
        )

    return F.array_join(let(surrogate.rlike(SEPARATOR_PATTERN), format_tokens), "")
