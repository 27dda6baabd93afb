"""Remove boilerplate lines that appear on too large a fraction of a site's pages. Uses no Python UDFs.

Only line hashes are shuffled, and both counts use map-side partial aggregation, so a skewed host or line emits one row
per task. A host has at most ``mean lines per page / max_share`` boilerplate lines regardless of its page count, so
they fit in a single lookup row that is joined to each of the host's pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    struct,
    transform,
    xxhash64,
)

from nutrilake.llm.expressions import let, split_lines, trim_whitespace
from nutrilake.llm.joins import staged, stage_with_cleanup
from nutrilake.operators.lookup import lookup_join


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line is boilerplate if it is on more than ``max_share`` of its host's pages and on at least ``min_pages``."""

    max_share: float = 0.02
    min_pages: int = 5


def boilerplate_lines(
    docs: DataFrame,
    host_col: str | Column,
    rule: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Return one row per ``host`` and boilerplate ``line_hash``, with its ``line_pages`` and ``host_pages`` counts.

    Lines are trimmed before comparison and counted once per page. Identical texts within a host, including duplicate
    rows, count as one page so that the body of a heavily duplicated page is not classified as boilerplate. Rows with a
    null host or text are ignored, and blank lines are never boilerplate.
    """

    def find_frequent_lines() -> DataFrame:
        valid_docs = docs.select(host_col, "text").toDF("host", "text").dropna()
        hashes = array_distinct(
            array_remove(_line_hashes(split_lines(col("text"))), _line_hash(lit("")))
        )
        pages = valid_docs.select(
            "host", xxhash64("text").alias("page"), hashes.alias("hashes")
        )
        lines = staged(
            pages.select(
                "host", "page", explode_outer("hashes").alias("line_hash")
            ).distinct(),
            "lines",
        )
        host_counts = staged(
            lines.groupBy("host").agg(count_distinct("page").alias("host_pages")),
            "hosts",
        )
        line_counts = (
            lines.dropna()
            .groupBy("host", "line_hash")
            .agg(count("*").alias("line_pages"))
        )
        line_counts = staged(
            line_counts.filter(col("line_pages") >= rule.min_pages), "repeated-lines"
        )
        return lookup_join(line_counts, host_counts, ["host"], "inner").filter(
            expr("line_pages / host_pages") > rule.max_share
        )

    return stage_with_cleanup(docs.sparkSession, "boilerplate", find_frequent_lines)


def strip_boilerplate(
    docs: DataFrame,
    host_col: str | Column,
    rule: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Remove boilerplate from ``text`` and add a ``removed_lines`` count, preserving all rows and columns.

    Remaining lines keep their order and whitespace. Text containing only boilerplate becomes empty, null text stays
    null, and rows with a null host are unchanged. An existing ``removed_lines`` column is overwritten.
    """
    boilerplate_by_host = (
        boilerplate_lines(docs, host_col, rule)
        .groupBy("host")
        .agg(collect_list("line_hash").alias("unwanted"))
    )
    keyed_docs = docs.select(host_col, struct("*")).toDF("host", "row")
    joined = lookup_join(
        keyed_docs, staged(boilerplate_by_host, "host-boilerplate"), ["host"]
    )
    stripped = let(
        split_lines(col("row.text")),
        lambda lines: _remove_lines(lines, coalesce("unwanted", array())),
    )
    results = joined.select("row", stripped.alias("result"))
    updated_row = (
        col("row")
        .withField("text", col("result.text"))
        .withField("removed_lines", col("result.removed"))
    )
    return results.select(updated_row.alias("row")).select("row.*")


def _line_hash(line: Column) -> Column:
    return xxhash64(trim_whitespace(line))


def _line_hashes(lines: Column) -> Column:
    return transform(lines, _line_hash)


def _remove_lines(lines: Column, boilerplate_hashes: Column) -> Column:
    def filter_lines(matched_hashes: Column) -> Column:
        return F.filter(
            lines, lambda line: ~array_contains(matched_hashes, _line_hash(line))
        )

    def build_result(content_lines: Column) -> Column:
        num_removed = coalesce(
            array_size(lines) - array_size(content_lines), lit(0)
        ).cast("bigint")
        return struct(
            array_join(content_lines, "\n").alias("text"), num_removed.alias("removed")
        )

    return let(
        let(array_intersect(boilerplate_hashes, _line_hashes(lines)), filter_lines),
        build_result,
    )
