"""Match web captures against a dated blocklist as of their fetch date, without Python UDFs.

The entries for each domain and path are converted to consecutive validity intervals. There is at most one per day, so
a full timeline fits in one row. Each capture is equi-joined to the timelines of its host suffixes and path prefixes,
which are then filtered to the interval containing its fetch date. This shuffles only distinct (address, date) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    lead,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
)

from nutrilake.llm.expressions import trim_whitespace
from nutrilake.llm.joins import staged, stage_with_cleanup
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise

# Supported actions in ascending precedence, used to break ties between entries for the same address and date.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)[^/?#]*([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return one row per ``domain``, ``path`` and interval during which it was blocked or allowed.

    ``entries`` has the columns ``domain``, ``path`` (null or '/' for all paths), ``action`` and ``listed_on``. An entry
    is valid from its listing date (``valid_from``, inclusive) to that of the next entry (``valid_to``, exclusive, or
    null if there is none). 'remove' only closes an interval. Entries with a null or empty domain, a missing date or an
    unknown action are ignored, and duplicates count once. Precedence within a date is 'block' > 'allow' > 'remove'.
    """
    actions = lit(list(ACTIONS))
    normalized = entries.select(
        _normalize_host(trim_whitespace(col("domain"))).alias("domain"),
        _build_path(
            _path_segments(coalesce(trim_whitespace(col("path")), lit("")))
        ).alias("path"),
        col("listed_on").try_cast("date").alias("valid_from"),
        array_position(actions, lower(trim_whitespace(col("action"))))
        .cast("int")
        .alias("rank"),
    )
    valid = normalized.filter("domain != '' AND valid_from IS NOT NULL AND rank > 0")
    daily = valid.groupBy("domain", "path", "valid_from").agg(
        element_at(actions, F.max("rank")).alias("action")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("domain", "path").orderBy("valid_from")
    )
    intervals = daily.select(
        "domain", "path", "action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter("action != 'remove'")


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching validity interval, ``rule``, to every capture.

    ``captures`` needs ``url`` and ``fetched_at``, which is cast to a date in the session time zone. Domains match their
    subdomains and paths match their subpaths. Among the active intervals, the longest domain takes precedence, then
    the longest path. A capture with no match, or with an unparseable host or date, is not blocked and has a null rule.
    Duplicate rows get the same result. Existing ``blocked`` and ``rule`` columns are overwritten.
    """
    intervals = validity_intervals(entries)
    timeline_sql = "collect_list(struct(domain, path, action, valid_from, valid_to))"
    timelines = staged(
        summarise(intervals, ["domain", "path"], timeline=timeline_sql), "timelines"
    )
    # Labels and segments beyond the longest entry cannot affect a match, so addresses can be truncated to that depth.
    max_labels, max_segments = timelines.select(
        coalesce(F.max(size(_host_labels(col("domain")))), lit(1)),
        coalesce(F.max(size(_path_segments(col("path")))), lit(0)),
    ).first()

    host, path = (
        regexp_extract(trim_whitespace(col("url")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    address = struct(
        F.slice(reverse(_host_labels(_normalize_host(host))), 1, max_labels).alias(
            "labels_from_top"
        ),
        F.slice(_path_segments(path), 1, max_segments).alias("segments"),
        col("fetched_at").try_cast("date").alias("day"),
    )
    keyed = captures.select(address.alias("address"), struct("*").alias("row"))
    rules = stage_with_cleanup(
        captures.sparkSession,
        "rules",
        lambda: _join_rules_as_of(keyed.select("address"), timelines),
    )
    flagged_row = (
        col("row")
        .withField("blocked", expr("rule.action <=> 'block'"))
        .withField("rule", col("rule"))
    )
    return (
        lookup_join(keyed, rules, ["address"])
        .select(flagged_row.alias("row"))
        .select("row.*")
    )


def _join_rules_as_of(addresses: DataFrame, timelines: DataFrame) -> DataFrame:
    """Return the most specific rule active for each address on its fetch date, using an as-of join."""
    labels = col("address.labels_from_top")
    segments = col("address.segments")
    domains = transform(
        labels, lambda _, n: array_join(reverse(F.slice(labels, 1, n + 1)), ".")
    )
    paths = transform(
        sequence(lit(0), array_size(segments)),
        lambda n: _build_path(F.slice(segments, 1, n)),
    )
    distinct_addresses = staged(
        addresses.filter("address.day IS NOT NULL").distinct(), "addresses"
    )
    candidates = distinct_addresses.withColumn("domain", explode(domains)).withColumn(
        "path", explode(paths)
    )
    is_active = "span.valid_from <= address.day AND (span.valid_to IS NULL OR address.day < span.valid_to)"
    matched = lookup_join(candidates, timelines, ["domain", "path"], "inner")
    active_rules = matched.selectExpr(
        "address", f"explode(filter(timeline, span -> {is_active})) AS rule"
    )
    return summarise(
        active_rules,
        ["address"],
        rule="max(struct(length(rule.domain), length(rule.path), rule)).rule",
    )


def _normalize_host(host: Column) -> Column:
    return btrim(lower(host), lit("."))


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _path_segments(path: Column) -> Column:
    return array_remove(split(path, "/"), "")


def _build_path(segments: Column) -> Column:
    return concat(lit("/"), array_join(segments, "/"))
