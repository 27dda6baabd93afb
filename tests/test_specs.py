"""Compare every query that has a SQL spec with the result of running that spec in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from nutrilake.catalog import QUERIES
from nutrilake.specs import has_spec, load_spec_sql
from tests.support import assert_matches_sql

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_as_large": ("large_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}
MAX_CONCURRENT_QUERIES = 8


def _assert_query_matches_spec(name: str, spark, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_spec_sql(name))


@pytest.fixture(scope="module")
def comparisons(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    inputs = {
        case["setup"]: [*map(request.getfixturevalue, SETUPS[case["setup"]])]
        for case in selected
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["setup"]): pool.submit(
            _assert_query_matches_spec, case["name"], *inputs[case["setup"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_spec(name)])
def test_query_matches_sql_spec(comparisons, name, setup):
    comparisons[name, setup].result()
