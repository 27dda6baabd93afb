"""Test detection of license notices injected into synthetic text."""

from __future__ import annotations

from nutrilake.llm.license_scan import scan_licenses
from nutrilake.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan

EDITED_LICENSE_CASES = {
    "RELEASED under the\nterms of the MIT-license!": [("MIT", 1.0)],
    "Licensed under Apache License 2.0": [("Apache-2.0", 0.75)],
    "All rights reserved. All rights reserved.": [("All-Rights-Reserved", 1.0)] * 2,
    "All rights reserved. Licensed under CC BY-SA 4.0.": [
        ("CC-BY-SA-4.0", 1.0),
        ("All-Rights-Reserved", 1.0),
    ],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": [("LGPL-2.1", 1.0)],
    "// SPDX-License-Identifier: Other-2.0": [],
    "Released under the Other License.": [],
    "License MIT the under released": [],
    f"All {generate_prose(1, 20)} rights {generate_prose(2, 20)} reserved": [],
    "the the the the the the mit": [],
}


def test_identifies_correct_license_for_every_template(spark):
    texts = [
        f"the {generate_prose(1, 40)} the\n{template.text}. The {generate_prose(2, 40)}"
        for template in TEMPLATES
    ]
    result_df = scan_licenses(make_parquet_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "license", "coverage", "notices.start"
    )
    assert_same_rows(
        result_df,
        [(n, template.license, 1.0, [42]) for n, template in enumerate(TEMPLATES)],
    )
    assert "Exchange" not in physical_plan(result_df)


def test_matches_edited_notices_but_not_scattered_or_reordered_words(spark):
    result_df = scan_licenses(make_parquet_df(spark, enumerate(EDITED_LICENSE_CASES)))
    matches_df = result_df.selectExpr(
        "doc_id", "arrays_zip(notices.license, notices.coverage)"
    )
    assert_same_rows(matches_df, enumerate(EDITED_LICENSE_CASES.values()))


def test_breaks_custom_template_ties_by_license_name(spark):
    templates = [
        Template("b", "use it freely"),
        Template("a", "Use it freely"),
        Template("wordless", "..."),
    ]
    docs_df = make_parquet_df(spark, [(1, "You may use it freely.")])
    assert_same_rows(
        scan_licenses(docs_df, templates), [(1, "a", 1.0, [("a", 1.0, 3, 2, 5)])]
    )
    assert_same_rows(scan_licenses(docs_df, []), [(1, None, 0.0, [])])


def test_detects_long_license_when_complete_repeated_or_with_gaps(spark):
    license_words = words("terms", 5000)
    filler_words = words("before", 777, "bb")
    words_with_gaps = [word for pos, word in enumerate(license_words) if pos % 100 < 90]
    texts = [
        filler_words + license_words + filler_words,
        filler_words + license_words + license_words,
        words_with_gaps,
        license_words[:2500],
        words("other", 20_000),
    ]
    docs_df = make_parquet_df(spark, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(docs_df, [Template("long", " ".join(license_words))])
    coverage_df = result_df.selectExpr(
        "doc_id", "transform(notices.coverage, share -> round(share, 2))"
    )
    assert_same_rows(coverage_df, enumerate([[1.0], [1.0, 1.0], [0.9], [], []]))
    assert result_df.filter("doc_id = 0").first().notices == [
        ("long", 1.0, 5000, 777, 5777)
    ]


def test_handles_edge_case_rows(spark):
    rows_without_notice = [
        (1, None),
        (2, ""),
        (3, "Released under the"),
        (4, "MIT License"),
    ]
    notice = "Released under the MIT License"
    rows_with_notice = [
        (5, f"{generate_prose(1, 200_000)} {notice}"),
        (None, notice),
        (None, notice),
    ]
    result_df = scan_licenses(
        with_clashing_columns(
            make_parquet_df(spark, rows_without_notice + rows_with_notice)
            .coalesce(1)
            .sortWithinPartitions("doc_id")
        )
    )
    expected = [(doc_id, None, 0.0) for doc_id, _ in rows_without_notice] + [
        (doc_id, "MIT", 1.0) for doc_id, _ in rows_with_notice
    ]
    assert_same_rows(result_df.drop("notices"), expected)


def test_handles_empty_input(spark):
    assert scan_licenses(make_parquet_df(spark, [])).collect() == []
