"""Tests that sketch-based reports match the exact values within their stated error bounds."""

from __future__ import annotations

from nutrilake.plans.cleaning import approx_batch_medians
from nutrilake.reports.areas import SKETCHES, approx_children_by_area
from nutrilake.reports.growth import PERCENTILES, approx_growth_percentiles
from nutrilake.sources.store import read_store
from tests.support import assert_same_rows, sql_rows

RANK_ERROR = 0.01


def assert_near_rank(
    estimate: float | None, values: list[float], quantile: float
) -> None:
    assert (estimate is None) == (not values)
    assert sum(value < estimate for value in values) <= (quantile + RANK_ERROR) * len(
        values
    )
    assert sum(value > estimate for value in values) <= (
        1 - quantile + RANK_ERROR
    ) * len(values)


def values_by_key(data_dir: str, keys: str, source: str) -> dict[tuple, list[float]]:
    groups = sql_rows(
        data_dir, f"SELECT {keys}, list(value) FROM {source} GROUP BY ALL"
    )
    return {
        tuple(key): [value for value in values if value is not None]
        for *key, values in groups
    }


def test_approx_batch_medians_are_within_rank_error(spark, data_dir):
    values = values_by_key(data_dir, "archivo_id, measure", "${surviving_measures}")
    rows = approx_batch_medians(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in values.items()]
    )
    for row in rows:
        assert_near_rank(row.median_estimate, values[row[:2]], 0.5)


def test_approx_growth_percentiles_are_within_rank_error(spark, data_dir):
    source = "${body_measures} WHERE isfinite(edad_meses) AND value IS NOT NULL"
    values = values_by_key(data_dir, "sexo, floor(edad_meses), measure", source)
    rows = approx_growth_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(group)) for key, group in values.items()]
    )
    for row in rows:
        assert list(row[4:]) == sorted(row[4:])
        for name, quantile in PERCENTILES.items():
            assert_near_rank(row[name], values[row[:3]], quantile)


def test_approx_children_by_area_is_within_tolerance(spark, data_dir, tmp_path):
    exact_counts = {
        row[:4]: row[4] for row in sql_rows(data_dir, "FROM ${exact_children_by_area}")
    }
    rows = approx_children_by_area(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in rows], list(exact_counts))
    for row in rows:
        assert abs(row.children_estimate - exact_counts[row[:4]]) <= max(
            2, 0.05 * exact_counts[row[:4]]
        )
    assert (
        read_store(spark, str(tmp_path))
        .read(SKETCHES)
        .filter("length(children) > 20000")
        .isEmpty()
    )
