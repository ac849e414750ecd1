"""Entity types and regex patterns for detecting personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.llm.documents import row_key, text_or_empty

NamePools = Mapping[str, Sequence[str]]

# Common given names by script and gender. Replacement names are drawn from the same pool.
GIVEN_NAMES: NamePools = {
    "latin female": """alice amelia anna barbara camille carmen charlotte claire elena elizabeth
        emily emma fatima hannah isabel jane jennifer julia laura linda lucia margaret maria marie
        mary monika olivia patricia priya sarah sophie susan""".split(),
    "latin male": """ahmed andrew antonio carlos charles daniel david george hans henry jacques
        james javier john jorge joseph juan klaus luis michael miguel oliver pablo paul pedro peter
        pierre richard robert stefan thomas william""".split(),
    "cyrillic female": "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    "cyrillic male": "александр алексей андрей владимир дмитрий иван михаил николай сергей".split(),
    "greek female": "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    "greek male": "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}

TITLE_PATTERN = r"(?:(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Señora?|[Гг]-(?:н|жа))\.? )"
NAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
NAME_SEPARATOR_PATTERN = (
    r" (?:\p{Lu}\. ){0,2}(?:(?:v[ao]n(?: de[nr])?|de(?: la)?|del|d[aiu]) )?"
)
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
DOMAIN_PATTERN = r"(?:[\p{L}\p{N}_-]{1,63}+\.){1,8}\p{L}{2,24}"
HEXTETS_PATTERN = r"[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4})"
SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?"""
)
START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
NEVER_MATCH_PATTERN = "(?!)"


class EntityPattern(NamedTuple):
    """Patterns for one entity format: a preserved prefix (``lead``) and a ``body`` to replace."""

    kind: str
    lead: str
    body: str


ENTITY_PATTERNS = (
    EntityPattern(
        "email", "", r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@" + DOMAIN_PATTERN
    ),
    EntityPattern(
        "secret",
        SECRET_NAME_PATTERN + r"""(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))""",
        r"""[^\s"']{5,}[\p{L}\p{N}]""",
    ),
    EntityPattern("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret", "gh[opsu]_|sk_live_|xox[bp]-", "[A-Za-z0-9-]{19,255}[A-Za-z0-9]"
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{3}\d){1,5}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card",
        "",
        r"\d{4}(?<!\d\.\d{4})(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "ipv4", "", rf"(?=\d)(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)"
    ),
    EntityPattern(
        "ipv6",
        "",
        rf"(?=\w{{4}}:)(?:{HEXTETS_PATTERN}{{7}}|{HEXTETS_PATTERN}{{0,5}}::{HEXTETS_PATTERN}{{0,5}})",
    ),
    EntityPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", r"\+(?:[17]|\d{2})[ .-]?", r"\d(?:[ .-]?\d){6,11}"),
)


def build_mention_pattern(text: Column, given_names: NamePools) -> Column:
    """Build a per-document regex that matches all PII mentions in ``text``.

    A person is detected by a title, or by a known given name followed by another name. The full
    name may include a middle name or a second surname. Each name part, excluding initials and
    particles like "van", then matches anywhere in the text, even on its own.
    """
    known_names = "|".join(
        rf"\Q{name.capitalize()}\E" for pool in given_names.values() for name in pool
    )
    given_name = f"(?:{known_names or NEVER_MATCH_PATTERN})"
    next_name = f"{NAME_SEPARATOR_PATTERN}(?!{TITLE_PATTERN}){NAME_PATTERN}"
    person_prefix = (
        rf"(?=[\p{{Lu}}г]){START}(?:{TITLE_PATTERN}{{1,3}}|(?={given_name}{next_name}))"
    )
    person_regex = (
        f"{person_prefix}((?:{given_name} ){{0,2}}{NAME_PATTERN}(?:{next_name})?){END}"
    )
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(person_regex), 1), " ")
    name_parts = F.array_distinct(
        F.regexp_extract_all(full_names, F.lit(NAME_PATTERN), 0)
    )
    entity_regex = "|".join(
        f"(?:{pattern.lead})(?:{pattern.body})" for pattern in ENTITY_PATTERNS
    )
    name_regex = F.concat_ws(
        "|", F.sort_array(name_parts, asc=False), F.lit(NEVER_MATCH_PATTERN)
    )
    return F.concat(
        F.lit(rf"{START}(?:{entity_regex}|(?=\p{{Lu}})(?:"),
        name_regex,
        F.lit(f")){END}"),
    )


def find_mentions(docs: DataFrame, given_names: NamePools = GIVEN_NAMES) -> DataFrame:
    """Return one row per PII mention, with its ``row_key`` and ordinal in the document (``place``).

    Each mention is split into ``lead`` and ``body``. Mentions with the same ``kind`` and ``entity``
    refer to the same entity, regardless of spacing, punctuation or (except for secrets) case.
    """
    text = text_or_empty()
    matches = F.regexp_extract_all(text, build_mention_pattern(text, given_names), 0)
    mentions = docs.select(row_key(), F.posexplode(matches).alias("place", "mention"))
    pattern_cases = [
        F.when(
            F.col("mention").rlike(
                anchored_regex := f"^({pattern.lead})(?:{pattern.body})$"
            ),
            F.struct(
                F.lit(pattern.kind).alias("kind"),
                F.regexp_extract("mention", anchored_regex, 1).alias("lead"),
            ),
        )
        for pattern in ENTITY_PATTERNS
    ]
    classification = F.coalesce(
        *pattern_cases, F.expr("struct('name' AS kind, '' AS lead)")
    )
    kind = F.col("kind")
    body = F.expr("substring(mention, length(lead) + 1)")
    entity = (
        F.when(kind == "secret", body)
        .when(
            kind.isin("card", "iban", "phone", "ssn"),
            F.lower(F.translate(body, " ().-", "")),
        )
        .otherwise(F.lower(body))
    )
    classified = mentions.select("*", F.inline(F.array(classification)))
    return classified.withColumns({"body": body, "entity": entity}).drop("mention")
