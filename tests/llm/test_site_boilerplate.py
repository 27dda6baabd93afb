"""Test per-site boilerplate removal on synthetic pages with hand-computed expected results."""

from __future__ import annotations

from pyspark.sql.functions import lit, lower

from nutrilake.llm.site_boilerplate import (
    BoilerplateConfig,
    boilerplate_lines,
    strip_boilerplate,
)
from tests.llm.corpus import make_parquet_df, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

PAGES_SCHEMA = "doc_id bigint, site string, text string"
RULE = BoilerplateConfig(max_share=0.5, min_pages=2)


def test_removes_only_lines_above_per_site_frequency_threshold(any_spark):
    pages = [
        (1, "small", "Menu\none\n\nhalf"),
        (2, "small", " Menu\r\ntwo\n\nMenu\nhalf"),
        (3, "small", "Menu"),
        (4, "small", "four\n\nfour\nfour"),
        *[(n, "large", f"Menu\n{n}") for n in (5, 6, 7)],
        *[(n, "large", str(n)) for n in (8, 9, 10)],
        (11, "single", "Menu"),
    ]
    docs = make_parquet_df(any_spark, pages, PAGES_SCHEMA)
    cleaned_pages = [
        (1, "small", "one\n\nhalf", 1),
        (2, "small", "two\n\nhalf", 2),
        (3, "small", "", 1),
    ]
    result = strip_boilerplate(docs, "site", RULE)
    assert_same_rows(result, [*cleaned_pages, *[(*page, 0) for page in pages[3:]]])
    assert_same_rows(
        boilerplate_lines(docs, "site", RULE).drop("line_hash"), [("small", 3, 4)]
    )
    assert "Python" not in physical_plan(result)


def test_handles_edge_case_rows_and_duplicates(spark):
    long_text = "\n".join(map(str, range(200_000)))
    unchanged_pages = [
        (1, "a", None),
        (2, "a", ""),
        (3, None, "Menu\nx"),
        (4, None, "Menu\ny"),
        *[(5, "b", "copied")] * 9,
    ]
    pages = [
        *unchanged_pages,
        (None, "a", "Menu\nz"),
        (6, "A", f"{long_text}\nMenu"),
        (6, "A", f"{long_text}\nMenu"),
    ]
    docs = with_clashing_columns(
        make_parquet_df(spark, pages, PAGES_SCHEMA)
    ).withColumn("removed_lines", lit("old"))
    result = strip_boilerplate(docs, lower("site"), RULE)
    assert result.columns == docs.columns
    expected = [
        *[(*page, 0) for page in unchanged_pages],
        (None, "a", "z", 1),
        *[(6, "A", long_text, 1)] * 2,
    ]
    assert_same_rows(result.select("doc_id", "site", "text", "removed_lines"), expected)


def test_handles_empty_input(spark):
    assert (
        strip_boilerplate(make_parquet_df(spark, [], PAGES_SCHEMA), "site").collect()
        == []
    )
