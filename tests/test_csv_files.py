"""Test the CSV reader against Python's csv module. The files are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from datetime import date

import pytest

from nutrilake.plans.deliveries import ingest_batch_folder, load_csv_deliveries
from nutrilake.schemas import RAW_COLUMNS
from nutrilake.sources.csv_files import MAX_WHOLE_FILE_BYTES, read_csv_folder
from nutrilake.sources.folders import unpacked_id
from tests.by_hand import parse_csv_records
from tests.handmade import (
    VALID_CELLS,
    HEADER,
    make_csv_text,
    make_file,
    make_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, physical_plan, sql_rows


def read_deliveries(data_dir: str) -> list[tuple[int, str, str]]:
    sql = "SELECT entrega_id, nombre, coalesce(contenido, '') FROM entregas WHERE nombre LIKE '%.csv'"
    return sql_rows(data_dir, sql)


def test_parses_records_using_per_file_headers(spark, data_dir):
    files = read_deliveries(data_dir)
    expected = [
        (file_id, n, *cells)
        for file_id, _, text in files
        for n, cells in enumerate(parse_csv_records(text), start=1)
    ]
    assert_same_rows(ingest_batch_folder(spark, data_dir), expected)


def test_lands_files_unchanged_and_records_rejections(spark, odd_dir, tmp_path):
    ingest_batch_folder(spark, odd_dir, str(tmp_path))
    texts = sql_rows(
        odd_dir, "SELECT contenido FROM entregas WHERE contenido IS NOT NULL"
    )
    assert_same_rows(
        [(path.read_bytes().decode(),) for path in (tmp_path / "files").iterdir()],
        texts,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected")).drop("entrega_id"),
        [
            ("lacking.csv", "missing_column", "PCTE_IDE"),
            ("twice.csv", "duplicate_column", ""),
            ("blank.csv", "unreadable", None),
            ("failed.csv", "unreadable", None),
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 2000, MAX_WHOLE_FILE_BYTES])
def test_split_and_whole_file_reads_match_and_isolate_malformed_quoting(
    spark, odd_dir, tmp_path, whole_file_bytes
):
    well_formed_files = {
        file_id: text for file_id, _, text in read_deliveries(odd_dir) if text
    }
    malformed_files = {
        100: make_csv_text(HEADER, [VALID_CELLS]) + '1,"never closed\n2',
        101: make_csv_text(HEADER, []) + '1,a"b"c\n',
    }
    for file_id, text in (well_formed_files | malformed_files).items():
        (tmp_path / f"{file_id}-batch.csv").write_bytes(text.encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    landing = read_csv_folder(
        small_split_session,
        str(tmp_path),
        file_id=unpacked_id,
        whole_file_bytes=whole_file_bytes,
    )
    expected = [
        (file_id, n, *cells)
        for file_id, text in well_formed_files.items()
        for n, cells in enumerate(parse_csv_records(text), start=2)
    ]
    assert_same_rows(landing.rows.select("archivo_id", "fila", *RAW_COLUMNS), expected)
    assert_same_rows(
        landing.files.filter("encabezado IS NULL").select("archivo_id"),
        [(100,), (101,)],
    )


def test_csv_load_matches_equivalent_workbook_load(spark, odd_dir, tmp_path):
    files, rows = [], []
    for file_id, name, text in read_deliveries(odd_dir):
        files.append(make_file(file_id, f"{name}.xlsx"))
        records = enumerate(parse_csv_records(text), start=2)
        rows += [
            dict(zip(RAW_COLUMNS, cells), archivo_id=file_id, fila=n)
            for n, cells in records
        ]
    workbook_data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"archivos": files, "atenciones": rows}
    )

    summary_exprs = [
        "batch_seq",
        "status = 'ok'",
        "rows_read",
        "quarantined",
        "inserted",
        "updated",
    ]
    expected = sql_rows(
        workbook_data_dir,
        f"SELECT archivo_id, {', '.join(summary_exprs)} FROM ${{load_batches}}",
    )
    assert any(row[-2] for row in expected)
    assert_same_rows(
        load_csv_deliveries(spark, odd_dir).selectExpr("entrega_id", *summary_exprs),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [0, MAX_WHOLE_FILE_BYTES])
def test_end_of_file_parsing_is_independent_of_file_size(
    spark, tmp_path, whole_file_bytes
):
    expected_by_ending = {
        "x\r": "x",
        '"x"\r': "x",
        "x\r\r": "x\r",
        '"x\r"': "x\r",
        "x\r\n\r": "x",
        "x\ry": "x\ry",
    }
    for file_id, ending in enumerate(expected_by_ending):
        (tmp_path / f"{file_id}-batch.csv").write_bytes(
            f"{','.join(HEADER)}\n{',' * 23}{ending}".encode()
        )
    landing = read_csv_folder(
        spark, str(tmp_path), file_id=unpacked_id, whole_file_bytes=whole_file_bytes
    )
    assert_same_rows(
        landing.rows.select("archivo_id", RAW_COLUMNS[-1]),
        enumerate(expected_by_ending.values()),
    )


@pytest.mark.parametrize("whole_file_bytes", [0, MAX_WHOLE_FILE_BYTES])
def test_reads_each_matching_file_once_and_preserves_visit_date(
    spark, tmp_path, whole_file_bytes
):
    text = make_csv_text([*HEADER, "ATEMED_FECHA"], [VALID_CELLS])
    for name in ("_enero.csv", "_a=b.csv", "mayo.csv", ".hidden.csv", "_other.txt"):
        (tmp_path / name).write_text(text, encoding="utf-8")
    (tmp_path / "empty.csv").touch()
    landing = read_csv_folder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    result = landing.files.join(landing.rows, "archivo_id", "left").select(
        "ruta", "atemed_fecha"
    )
    expected = dict.fromkeys(
        ["_enero.csv", "_a=b.csv", "mayo.csv"], date(2022, 9, 1)
    ) | {"empty.csv": None}
    assert_same_rows(
        result,
        [
            (f"file:{tmp_path}/{name}", visit_date)
            for name, visit_date in expected.items()
        ],
    )
    assert "content" not in physical_plan(result)
