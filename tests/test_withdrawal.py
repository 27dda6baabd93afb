"""Tests for withdrawing previously loaded files from a store. All visits are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from nutrilake.cli import main
from nutrilake.operators.dedupe import keep_last
from nutrilake.plans import withdrawal
from nutrilake.plans.grouping import read_groups, run_grouping
from nutrilake.plans.load import find_differing_tables, run_load
from nutrilake.plans.refresh import run_refresh
from nutrilake.plans.withdrawal import RETIROS, run_withdrawal, withdraw_batches
from nutrilake.schemas import CUARENTENA
from nutrilake.sources.landing import read_landing
from nutrilake.sources.store import Store
from tests.handmade import make_file, make_measurement, make_visit, write_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory) -> str:
    late_visits = [
        make_visit(2, row_num, pcte_ide=child_id, pcte_peso="99")
        for row_num, child_id in enumerate(["101", "102", "103"], start=2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("story"),
        archivos=[
            make_file(1, "a.xlsx", day=0),
            make_file(2, "b.xlsx", day=91),
            make_file(3, "c.xlsx", header=None, day=500),
        ],
        atenciones=[make_visit(1, 2, pcte_peso="8"), *late_visits],
        mediciones=[
            make_measurement("m1", "102", peso=1.0),
            make_measurement("m2", "102", peso=2.0),
        ],
    )


def test_withdrawal_rewrites_restores_or_removes_rows(spark, story_dir, tmp_path):
    changes_df = withdraw_batches(spark, story_dir, str(tmp_path))
    assert_same_rows(
        changes_df.filter("tabla IN ('mediciones', 'ninos')").drop("tabla"),
        [
            ("101|E441|2021-03-04", 2, "rewritten", 1, 2, 8.0, 78.0),
            ("102|E441|2021-03-04", 2, "restored", None, None, 1.0, None),
            ("103|E441|2021-03-04", 2, "removed", None, None, None, None),
            ("101", 2, "rewritten", 1, 2, None, None),
            ("102", 2, "removed", None, None, None, None),
            ("103", 2, "removed", None, None, None, None),
        ],
    )
    store = Store(spark, str(tmp_path))
    main(
        [
            "withdraw",
            "--input",
            story_dir,
            "--format",
            "tables",
            "--store",
            store.root,
            "--files",
            "2",
        ]
    )
    assert store.snapshot().read(RETIROS).isEmpty()
    assert find_differing_tables(store.snapshot(2), store.snapshot(3)) == []


def test_withdrawal_deduplicates_only_affected_keys(spark, tmp_path, monkeypatch):
    ranked_child_ids = []

    def keep_last_spy(df, keys, order):
        if "diagnostico_id" in df.columns:
            ranked_child_ids.extend(row.nino_id for row in df.collect())
        return keep_last(df, keys, order)

    monkeypatch.setattr(withdrawal, "keep_last", keep_last_spy)
    files = [make_file(1, "a.xlsx", day=0), make_file(2, "b.xlsx", day=91)]
    visits = [
        *[make_visit(1, n + 2, pcte_ide=str(n)) for n in range(20)],
        make_visit(2, 2, pcte_ide="7"),
    ]
    withdraw_batches(spark, write_tables(tmp_path, archivos=files, atenciones=visits))
    assert ranked_child_ids == ["7"]


def test_successive_withdrawals_match_load_without_withdrawn_files(
    any_spark, odd_dir, tmp_path
):
    landing = read_landing(any_spark, odd_dir)
    store, expected_store = (
        Store(any_spark, str(tmp_path / name), base=odd_dir)
        for name in ("store", "expected")
    )
    run_load(landing, store)
    for file_filter in ("archivo_id IN (2, 3)", "archivo_id = -1"):
        actual = run_withdrawal(landing, store, landing.files.filter(file_filter))
    expected = run_load(
        replace(landing, files=landing.files.filter("archivo_id NOT IN (-1, 2, 3)")),
        expected_store,
    )
    assert find_differing_tables(actual, expected) == []
    assert_same_rows(
        *(
            snapshot.read(CUARENTENA).select("archivo_id", "fila")
            for snapshot in (actual, expected)
        )
    )


def test_withdrawal_requires_rows_of_remaining_files_and_propagates_on_refresh(
    large_spark, story_dir, tmp_path
):
    landing = read_landing(large_spark, story_dir)
    store = Store(large_spark, str(tmp_path / "store"))
    results_store = Store(large_spark, str(tmp_path / "results"))
    run_grouping(run_load(landing, store), results_store)
    late_files_df = landing.files.filter("archivo_id = 2")
    with pytest.raises(ValueError, match="a.xlsx"):
        run_withdrawal(
            replace(landing, rows=landing.rows.filter("archivo_id = 2")),
            store,
            late_files_df,
        )
    assert store.snapshot().version == 1

    groups_df = read_groups(
        run_refresh(run_withdrawal(landing, store, late_files_df), results_store)
    )
    assert_same_rows(groups_df.select("mediciones_detalle.peso"), [([8.0],)])
