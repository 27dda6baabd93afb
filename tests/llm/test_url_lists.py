"""Test the point-in-time URL blocklist against a replay of its entries. Hosts, credentials and entries are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from nutrilake.llm.url_lists import ACTIONS, apply_url_rules, validity_intervals
from tests.llm.corpus import make_parquet_df, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

ENTRIES_SCHEMA = "domain string, path string, action string, listed_on date"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def date_from_offset(days: int) -> date:
    return date(2024, 1, 1) + timedelta(days)


def reference_is_blocked(
    entries: list[tuple], host: str, path: str, as_of: date
) -> bool:
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    )
    latest_actions = {
        (domain, prefix): action
        for domain, prefix, action, listed_on in sorted_entries
        if listed_on <= as_of
    }
    matching_rules = [
        (len(domain), len(prefix), action)
        for (domain, prefix), action in latest_actions.items()
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{prefix.rstrip('/')}/")
    ]
    return bool(matching_rules) and max(matching_rules)[2] == "block"


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 1),
        ("block", 1),
        ("remove", 5),
        ("Allow", 9),
        ("remove", 12),
        ("block", 12),
        ("allow", 12),
    ]
    invalid_entries = [
        (None, "/", "block", date_from_offset(1)),
        ("", "/", "block", date_from_offset(1)),
        ("b.test", "/", "block", None),
    ]
    invalid_entries += [
        ("a.test", "/", None, date_from_offset(2)),
        ("a.test", "/", "typo", date_from_offset(3)),
    ]
    entries = make_parquet_df(
        spark,
        [("A.test.", None, action, date_from_offset(n)) for action, n in history]
        + invalid_entries,
        ENTRIES_SCHEMA,
    )
    expected = [
        ("block", date_from_offset(1), date_from_offset(5)),
        ("allow", date_from_offset(9), date_from_offset(12)),
        ("block", date_from_offset(12), None),
    ]
    assert_same_rows(
        validity_intervals(with_clashing_columns(entries)),
        [("a.test", "/", *interval) for interval in expected],
    )


def test_blocked_flags_match_reference_as_of_capture_date(any_spark):
    rng = random.Random(1)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["/", "/p", "/p/q", "/pq", "/r"]
    entries = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            date_from_offset(rng.randrange(20)),
        )
        for _ in range(70)
    ]
    captures, expected = [], []
    for _ in range(600):
        host = rng.choice(["", "www.m."]) + rng.choice(hosts)
        path = rng.choice(paths) + rng.choice(["", "/s/t/u"])
        fetched_at = datetime(2024, 1, 1) + timedelta(
            rng.randrange(22), rng.choice([0, -1])
        )
        captures.append((f"https://{host}{path}", fetched_at))
        expected.append(
            (
                *captures[-1],
                reference_is_blocked(entries, host, path, fetched_at.date()),
            )
        )
    assert 100 < sum(row[2] for row in expected) < 500
    result = apply_url_rules(
        make_parquet_df(any_spark, captures, CAPTURES_SCHEMA),
        make_parquet_df(any_spark, entries, ENTRIES_SCHEMA),
    )
    assert_same_rows(result.drop("rule"), expected)
    assert "Python" not in physical_plan(result)


def test_handles_edge_case_captures(spark):
    fetched_at = datetime(2024, 6, 1)
    blocked_urls = [
        "HTTP://user:pw@A.Test.:8080/?q",
        " a.test",
        "a.test:80/x",
        "//a.test#x",
        "http://[::1]:80/",
        "a.test",
    ]
    blocked_urls += ["a.test", f"http://{'x.' * 50_000}a.test{'/y' * 50_000}"]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://a.test@b.test/",
        "http://b.test/a.test?u=http://x@a.test",
    ]
    allowed_urls += ["http://a.test.b"]
    rows = [
        (url, fetched_at, url in blocked_urls) for url in blocked_urls + allowed_urls
    ] + [("a.test", None, False)]
    captures = with_clashing_columns(
        make_parquet_df(spark, [row[:2] for row in rows], CAPTURES_SCHEMA)
    )
    entries = make_parquet_df(
        spark,
        [(host, None, "block", date_from_offset(0)) for host in ("a.test", "[::1]")],
        ENTRIES_SCHEMA,
    )
    result = apply_url_rules(captures, entries)
    assert result.columns == [*captures.columns, "blocked"]
    assert_same_rows(result.select("url", "fetched_at", "blocked"), rows)


def test_handles_empty_input(spark):
    empty_entries = make_parquet_df(spark, [], ENTRIES_SCHEMA)
    capture = ("http://a.test/", datetime(2024, 6, 1))
    assert (
        apply_url_rules(
            make_parquet_df(spark, [], CAPTURES_SCHEMA), empty_entries
        ).collect()
        == []
    )
    assert_same_rows(
        apply_url_rules(
            make_parquet_df(spark, [capture], CAPTURES_SCHEMA), empty_entries
        ),
        [(*capture, False, None)],
    )
