"""Tests for load output, failure handling and reruns. All visits are synthetic."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from nutrilake.plans import load
from nutrilake.plans.cleaning import clean_visits
from nutrilake.plans.grouping import load_and_group
from nutrilake.plans.load import (
    find_differing_tables,
    read_load_report,
    resume_interrupted_load,
    run_load,
)
from nutrilake.schemas import (
    CENTROS_SALUD,
    CUARENTENA,
    MEDICIONES,
    NINOS,
    NIVELES,
    PARROQUIAS,
    STORE_TABLES,
)
from nutrilake.sources.landing import read_landing
from nutrilake.sources.store import Store, read_store
from tests.handmade import HEADER, make_file, make_visit, write_tables
from tests.support import assert_fully_loaded, assert_same_rows, count_jobs, sql_rows

BIRTH_DATE = date(2021, 3, 4)


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("story"),
        archivos=[
            make_file(1, "b.xlsx"),
            make_file(2, "a.xlsx"),
            make_file(3, "c.xlsx", HEADER[1:]),
        ],
        atenciones=[
            make_visit(2, 2, pcte_ide="101.0", pcte_peso="8"),
            make_visit(2, 3, pcte_ide="102"),
            make_visit(2, 4, pcte_ide="102", pcte_peso="s/d"),
            make_visit(
                1, 2, pcte_ide="103", ent_nom="first in file", pcte_ult_imc_edad_z="-1"
            ),
            make_visit(
                1,
                3,
                pcte_ide="104",
                pcte_anios_en_meses=None,
                pcte_ult_imc_edad_z="-2",
                ent_nom="set aside!",
            ),
            make_visit(
                1,
                4,
                pcte_sexo=None,
                pcte_ult_imc_edad_z="",
                atemed_des_cie10="severa",
                ent_des_parr="nan.",
            ),
            make_visit(3, 2, pcte_peso="99"),
        ],
        mediciones=[
            {
                "_id": row_id,
                "nino_id": "103",
                "diagnostico_id": "E441",
                "fecha": BIRTH_DATE,
            }
            for row_id in ("m2", "m1")
        ],
    )


def test_small_load_matches_hand_computed_results(spark, story_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "nutrilake"):
        snapshot = run_load(
            read_landing(spark, story_dir), Store(spark, str(tmp_path), base=story_dir)
        )

    assert_same_rows(
        read_load_report(snapshot).select(
            "ruta", "status", "rows_read", "quarantined", "inserted", "updated"
        ),
        [
            ("a.xlsx", "ok", 3, 0, 1, 0),
            ("b.xlsx", "ok", 3, 1, 0, 2),
            ("c.xlsx", "missing_column", 1, 0, 0, 0),
        ],
    )
    assert_same_rows(
        snapshot.read(MEDICIONES).selectExpr(
            "IF(_id LIKE 'm_', _id, 'new')", "nino_id", "peso", "imc_z"
        ),
        [
            ("new", "101", 9.5, -1.5),
            ("m1", "103", 9.5, -1.0),
            ("m2", "103", None, None),
        ],
    )
    assert_same_rows(
        snapshot.read(NINOS),
        [
            ("101", None, BIRTH_DATE, "0013-", "00SEV"),
            ("103", "Mujer", BIRTH_DATE, "0013-", "00LEV"),
        ],
    )
    assert_same_rows(
        snapshot.read(CENTROS_SALUD),
        [("7", "0099", "FIRST IN FILE", "C1", "CENTRO", "111")],
    )
    assert_same_rows(snapshot.read(PARROQUIAS), [("111", "NAN", "RURAL", "11")])
    assert_same_rows(
        snapshot.read(NIVELES), [("00LEV", "LEV", "LEVE"), ("00SEV", "SEV", "SEVERA")]
    )
    assert_same_rows(
        snapshot.read(CUARENTENA).select(
            "ruta", "fila", "ent_nom", "edad_meses", "quarantine"
        ),
        [("b.xlsx", 3, "SET ASIDE", None, "null_age_band")],
    )
    assert "rejected c.xlsx: missing_column (PCTE_IDE)" in caplog.text
    assert (
        "3 files found, 2 accepted; 1 measurements inserted, 2 updated, 1 quarantined"
        in caplog.text
    )


def test_load_writes_all_eight_tables_with_unique_ids(any_spark, odd_dir, tmp_path):
    snapshot = run_load(
        read_landing(any_spark, odd_dir), Store(any_spark, str(tmp_path), base=odd_dir)
    )
    assert_fully_loaded(snapshot, odd_dir)
    ids = [row._id for row in snapshot.read(MEDICIONES).select("_id").collect()]
    assert len(ids) == len(set(ids) - {None})
    assert set(ids) > {
        existing_id
        for (existing_id,) in sql_rows(odd_dir, "SELECT _id FROM mediciones")
    }
    assert find_differing_tables(snapshot, read_store(any_spark, odd_dir)) == [
        table.name for table in STORE_TABLES
    ]


def test_load_commits_nothing_when_last_write_fails(
    spark, story_dir, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    store = Store(spark, str(tmp_path), base=story_dir)
    monkeypatch.setattr(load, "file_report", raise_storage_error)
    with pytest.raises(OSError, match="storage went away"):
        run_load(read_landing(spark, story_dir), store)
    assert store.snapshot().version == 0
    assert find_differing_tables(store.snapshot(), read_store(spark, story_dir)) == []


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, tmp_path):
    report_df = resume_interrupted_load(spark, odd_dir, str(tmp_path))
    expected = sql_rows(
        odd_dir, "SELECT * EXCLUDE (ruta, rows_read) FROM ${load_batches}"
    )
    assert_same_rows(report_df.drop("run_number"), expected)
    run_numbers = [
        row.run_number
        for row in report_df.filter("status = 'ok'").orderBy("batch_seq").collect()
    ]
    assert run_numbers == sorted(run_numbers)
    assert set(run_numbers) == {1, 2}
    assert_fully_loaded(read_store(spark, str(tmp_path)), odd_dir)


def test_resume_without_files_returns_empty_report(spark, empty_dir):
    assert resume_interrupted_load(spark, empty_dir).isEmpty()


def test_cleaning_reports_all_rejected_files_and_logs_report_path(
    spark, tmp_path, caplog
):
    files = [
        make_file(0, "good.xlsx"),
        *[make_file(n, f"bad {n:02d}.xlsx", header=None) for n in range(1, 26)],
    ]
    data_dir = write_tables(
        tmp_path / "in", archivos=files, atenciones=[make_visit(0, 2)]
    )
    report_dir = tmp_path / "report"
    assert clean_visits(spark, data_dir, str(report_dir)).count() == 1
    file_status_df = spark.read.parquet(str(report_dir)).select("archivo_id", "status")
    assert_same_rows(
        file_status_df, [(0, "ok"), *[(n, "unreadable") for n in range(1, 26)]]
    )
    assert (
        f"cut after 20 rejections; every rejected file is listed in file://{report_dir}"
        in caplog.text
    )


def test_load_and_group_logs_per_file_counts_within_spark_job_limit(
    spark, story_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "nutrilake"):
        job_count = count_jobs(
            spark, lambda: load_and_group(spark, story_dir, str(tmp_path)).collect()
        )
    assert "a.xlsx: ok, 1 inserted, 0 updated, 0 quarantined" in caplog.text
    assert "b.xlsx: ok, 0 inserted, 2 updated, 1 quarantined" in caplog.text
    assert f"the counts of every file are in file://{tmp_path}/cargas/" in caplog.text
    assert job_count <= 55
