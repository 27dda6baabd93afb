"""End-to-end CLI tests, from files on disk to the aggregated output. All visits are synthetic."""

from __future__ import annotations

import shutil

import pytest

from nutrilake.catalog import QUERIES
from nutrilake.cli import main
from nutrilake.schemas import AGRUPADAS, MEDICIONES
from nutrilake.sources.store import read_store
from nutrilake.specs import load_spec_sql
from nutrilake.streaming.cases import CHILD_STATUS, MONTHLY_CASES
from nutrilake.streaming.groups import GROUP_COUNTS
from tests.handmade import (
    VALID_CELLS,
    HEADER,
    make_csv_text,
    make_file,
    make_visit,
    write_tables,
    write_visits,
)
from tests.handmade_workbooks import make_text_rows_xml, write_workbook
from tests.support import assert_matches_sql, assert_same_rows


def test_loads_and_aggregates_workbooks_then_csv_files(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "result")
    landing_dir.mkdir()
    write_workbook(
        landing_dir / "january.xlsx",
        make_text_rows_xml([HEADER, [VALID_CELLS[name.lower()] for name in HEADER]]),
    )
    (landing_dir / "broken.xlsx").write_text("not a workbook")
    (landing_dir / "team.csv").write_text(
        make_csv_text(HEADER, [VALID_CELLS | {"pcte_ide": "102"}]), encoding="utf-8"
    )

    def read_groups():
        df = read_store(spark, result_dir).read(AGRUPADAS)
        return df.select(
            "idnivel",
            "nombre_parroquia",
            "total_ninos_unicos",
            "mediciones_detalle.nino_id",
        )

    main(
        [
            "run",
            "--input",
            str(landing_dir),
            "--store",
            store_dir,
            "--result",
            result_dir,
        ]
    )
    assert "unreadable" in capsys.readouterr().out
    assert_same_rows(read_groups(), [("00LEV", "RÍO", 1, ["101"])])

    main(["land", "--input", str(landing_dir), "--format", "csv", "--data", store_dir])
    main(
        [
            "load",
            "--input",
            store_dir,
            "--format",
            "tables",
            "--pattern",
            "*.csv",
            "--store",
            store_dir,
        ]
    )
    main(["compact", "--store", store_dir])
    main(["refresh", "--store", store_dir, "--result", result_dir])
    assert_same_rows(read_groups(), [("00LEV", "RÍO", 2, ["101", "102"])])


def test_cases_command_runs_two_streams_from_one_inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_visits(tmp_path / "inbox" / "1.parquet", [make_visit(1, 2), make_visit(1, 3)])
    main(["cases", "--inbox", str(tmp_path / "inbox"), "--result", str(tmp_path)])
    assert (
        read_store(spark, str(tmp_path / "children")).read(CHILD_STATUS).first().nivel
        == "LEVE"
    )
    assert (
        read_store(spark, str(tmp_path / "months")).read(MONTHLY_CASES).first().visits
        == 1
    )


def test_loads_file_from_notification_and_counts_measurements(spark, tmp_path):
    visits = [make_visit(1, 2), make_visit(1, 3, pcte_ide="102")]
    landing_dir = write_tables(
        tmp_path / "landed", archivos=[make_file(1, "a.xlsx")], atenciones=visits
    )
    store_dir, measurements_dir, counts_dir = (
        str(tmp_path / name) for name in ("store", "measurements", "counts")
    )
    (tmp_path / "announced").mkdir()
    shutil.copy(f"{landing_dir}/archivos.parquet", tmp_path / "announced")

    main(
        [
            "stream",
            "--inbox",
            str(tmp_path / "announced"),
            "--input",
            landing_dir,
            "--store",
            store_dir,
        ]
    )
    read_store(spark, store_dir).read(MEDICIONES).write.parquet(measurements_dir)
    main(
        [
            "counts",
            "--inbox",
            measurements_dir,
            "--store",
            store_dir,
            "--result",
            counts_dir,
        ]
    )
    expected = ("00LEV", "111", "7", "Mujer", "0013-", "13-24 meses", 2, 2)
    assert_same_rows(read_store(spark, counts_dir).read(GROUP_COUNTS), [expected])


def test_query_command_writes_full_result(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "audit")
    main(["query", "store_integrity_audit", "--data", odd_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), odd_dir, load_spec_sql("store_integrity_audit")
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}\n    " in help_text for name in QUERIES)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
