"""Test that licence detection ignores formatting but requires the exact wording."""

import textwrap

from quadrat.llm import queries
from quadrat.llm.license_texts import FULL_TEXTS, MIT, iter_license_texts
from quadrat.llm.licenses import scan_licenses
from quadrat.workspace import create_small_df
from tests.comparison import fetch_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    create_corpus_df,
    sort_records,
)
from tests.plans import PYTHON_OPERATORS, recorded_plans
from tests.samples import rows


def scanned(spark, texts, known_licenses=None):
    result = scan_licenses(create_corpus_df(spark, texts), known_licenses)
    return [row[1:] for row in rows(result, "doc_id", "license_id", "licenses")]


def test_identifies_every_known_license_text(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert [license_id for license_id, _ in scanned(spark, texts)] == list(license_ids)


def test_ignores_formatting_and_spelling_variants_but_not_wording(spark, any_size):
    commented_mit = textwrap.indent(textwrap.fill(MIT, 37), " * ")
    bsd, _ = FULL_TEXTS["BSD-3-Clause"]
    bsd = bsd.replace("1.", "(a)").replace("2.", "*").replace("3.", "iii)")
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Made Up\r\n\r\n{MIT.upper()}": "MIT",
        f"/*\n * © Made Up\n * All rights reserved.\n{commented_mit}\n */": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"): "MIT",
        bsd.replace("copyright holder", "copyright owner"): "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        MIT[:-40]: None,
        f"{MIT} Not for military use.": None,
        "Not released under the MIT License.": None,
    }
    assert scanned(spark, cases) == [
        (name, [name] if name else []) for name in cases.values()
    ]


def test_detects_license_paragraphs_and_lines_within_document(spark):
    gpl_notice = FULL_TEXTS["GPL-3.0-or-later"][0]
    text = f"Intro.\n\n{gpl_notice}\n\nMore.\nLicensed under CC BY-NC 4.0.\nAll rights reserved."
    expected = ["CC-BY-NC-4.0", "GPL-3.0-or-later", "LicenseRef-All-Rights-Reserved"]
    assert scanned(spark, [text]) == [(None, expected)]


def test_supports_custom_license_catalogue(spark):
    records = [
        ("B", "Use it."),
        ("A", "use it"),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    known_licenses = create_small_df(spark, records, "license_id string, text string")
    assert scanned(spark, ["USE IT!", "", "x"], known_licenses) == [
        ("A", ["A"]),
        (None, []),
        (None, []),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows(
        scan_licenses(create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "license_id",
        "licenses",
    )
    assert actual == sort_records((i, None, []) for i, _ in EDGE_CASE_ROWS)
    assert scanned(spark, []) == []


def test_query_detects_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (i, [name for notice, name in notices.items() if notice in text.split("\n")])
        for i, text in fetch_rows(
            "SELECT doc_id, text FROM documents ORDER BY 1", data_dir
        )
    ]
    with recorded_plans() as plans:
        assert (
            rows(queries.license_scan(spark, data_dir), "doc_id", "licenses")
            == expected
        )
    assert any(names for _, names in expected) and not plans.count_of(*PYTHON_OPERATORS)
