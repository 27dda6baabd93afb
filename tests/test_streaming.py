"""Tests for restarts and late-arriving data in the streaming jobs. All visits are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nutrilake.schemas import ARCHIVOS, CARGAS, CUARENTENA
from nutrilake.sources.landing import read_table
from nutrilake.sources.store import Draft, Store
from nutrilake.streaming.cases import (
    CHILD_STATUS,
    MONTHLY_CASES,
    stream_latest_child_status,
    update_child_status,
    update_monthly_cases,
)
from nutrilake.streaming.load import load_arrivals
from tests.handmade import make_visit, write_tables, write_visits
from tests.support import assert_fully_loaded, assert_same_rows, sql_rows

JANUARY, JUNE = date(2022, 1, 1), date(2022, 6, 1)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("dies_after_publishing", [False, True])
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, inbox, tmp_path, monkeypatch, dies_after_publishing
):
    original_publish = Draft.publish
    output = Store(spark, str(tmp_path / "output"))

    def simulate_crash(draft, **notes):
        if dies_after_publishing:
            original_publish(draft, **notes)
        raise OSError("machine lost")

    write_visits(inbox / "1.parquet", [make_visit(1, 2, atemed_fecha=JUNE)])
    update_monthly_cases(str(inbox), output)
    other_child_visit = make_visit(2, 2, pcte_ide="102", atemed_fecha=JUNE)
    write_visits(
        inbox / "2.parquet",
        [other_child_visit, make_visit(2, 3, atemed_fecha=JUNE.replace(day=2))],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Draft, "publish", simulate_crash)
        update_monthly_cases(str(inbox), output)

    write_visits(
        inbox / "3.parquet",
        [other_child_visit | {"archivo_id": 3}, make_visit(3, 3, atemed_fecha=JANUARY)],
    )
    update_monthly_cases(str(inbox), output)
    assert_same_rows(
        output.snapshot().read(MONTHLY_CASES),
        [(JUNE, "1", "LEVE", 3, 2), (JANUARY, "1", "LEVE", 1, 1)],
    )


def test_late_row_after_backfill_updates_earliest_dates_but_not_latest_status(
    spark, inbox, tmp_path
):
    output = Store(spark, str(tmp_path / "output"))
    landing_dir = write_tables(
        tmp_path / "landed",
        atenciones=[make_visit(1, 2, atemed_fecha=JUNE, pcte_peso=None)],
    )
    backfilled_df = stream_latest_child_status(spark, landing_dir, output.root)
    assert_same_rows(backfilled_df, [("101", JUNE, None, JUNE, "LEVE", "7", None)])

    write_visits(
        inbox / "2.parquet",
        [make_visit(2, 2, atemed_fecha=JANUARY, atemed_des_cie10="severa")],
    )
    update_child_status(str(inbox), output)
    assert_same_rows(
        output.snapshot().read(CHILD_STATUS),
        [("101", JANUARY, JANUARY, JUNE, "LEVE", "7", None)],
    )

    update_child_status(str(inbox), output)
    assert output.snapshot().version == 2
    assert output.snapshot().notes["last_batch"]["stream"] is not None


def test_streaming_files_out_of_path_order_matches_batch_load(
    spark, odd_dir, inbox, tmp_path
):
    store = Store(spark, str(tmp_path / "store"), base=odd_dir)
    for path_filter in ("ruta >= 'in/b'", "ruta < 'in/b'"):
        read_table(spark, odd_dir, ARCHIVOS).filter(path_filter).write.mode(
            "append"
        ).parquet(str(inbox))
        load_arrivals(str(inbox), odd_dir, store)

    snapshot = store.snapshot()
    assert_fully_loaded(snapshot, odd_dir)
    expected_statuses = sql_rows(
        odd_dir, "SELECT archivo_id, status FROM ${validate_batches}"
    )
    assert_same_rows(
        snapshot.read(CARGAS).select("archivo_id", "status"), expected_statuses
    )
    expected_quarantined = sql_rows(
        odd_dir,
        "SELECT archivo_id, fila FROM ${clean_visits} WHERE quarantine IS NOT NULL",
    )
    assert_same_rows(
        snapshot.read(CUARENTENA).select("archivo_id", "fila"), expected_quarantined
    )
