"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from nutrilake.catalog import QUERIES
from tests.support import physical_plan


@pytest.mark.parametrize("name", ["parse_visit_fields", "normalize_visit_text"])
def test_row_level_jobs_avoid_shuffles_python_udfs_and_notes_column(
    spark, sample_dir, name
):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Exchange|Python|atemed_nota", plan)


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        physical_plan(QUERIES["cleaning_funnel"](spark, sample_dir)),
    )


def test_dimensions_are_broadcast_only_below_size_threshold(
    spark, large_spark, odd_dir
):
    assert (
        physical_plan(QUERIES["join_measurements"](spark, odd_dir)).count(
            "BroadcastHashJoin"
        )
        == 6
    )
    assert "Broadcast" not in physical_plan(
        QUERIES["join_measurements"](large_spark, odd_dir)
    )


def test_group_metrics_skip_collect_list_and_prune_body_measure_columns(
    spark, sample_dir
):
    plan = physical_plan(QUERIES["top_levels_by_groups"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("collect_list|talla", plan)


def test_null_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(QUERIES["level_transitions"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(pcte_ide)" in plan
