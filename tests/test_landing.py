"""Tests for ordering and filtering rows in the landing zone. All files and visits are synthetic."""

from __future__ import annotations

import pytest

from nutrilake.sources import landing as landing_module
from nutrilake.sources.landing import (
    Landing,
    filter_rows_by_files,
    get_rows_with_load_order,
    read_landing,
    write_landing,
)
from tests.handmade import make_file, make_visit, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    files = [
        make_file(1, "b.xlsx"),
        make_file(2, "a.xlsx", header=None),
        make_file(3, "B.xlsx"),
        make_file(4, "c.csv"),
    ]
    rows = [make_visit(archivo_id, 2) for archivo_id in range(1, 6)]
    return read_landing(spark, write_tables(tmp_path, archivos=files, atenciones=rows))


def test_rows_of_readable_files_are_ordered_by_path(landing):
    assert_same_rows(
        get_rows_with_load_order(landing).select("ruta", "batch_seq", "fila"),
        [("B.xlsx", 1, 2), ("b.xlsx", 3, 2)],
    )


@pytest.mark.parametrize("listed", [2, 1])
def test_file_filter_returns_only_rows_of_selected_files(landing, monkeypatch, listed):
    monkeypatch.setattr(landing_module, "MAX_LISTED_IDS", listed)
    filtered_df = filter_rows_by_files(
        landing.files.filter("archivo_id != 2"), landing.rows
    )
    assert_same_rows(filtered_df.select("archivo_id"), [(1,), (3,)])


@pytest.mark.parametrize("listed", [2, 1])
def test_file_filter_prunes_partitions_of_excluded_files(
    spark, landing, monkeypatch, tmp_path, listed
):
    monkeypatch.setattr(landing_module, "MAX_LISTED_IDS", listed)
    write_landing(landing, str(tmp_path / "kept"))
    (excluded_file,) = (tmp_path / "kept" / "atenciones.parquet" / "archivo_id=2").glob(
        "*.parquet"
    )
    excluded_file.write_text("damaged on purpose")
    saved_landing = read_landing(spark, str(tmp_path / "kept"))
    filtered_df = filter_rows_by_files(
        saved_landing.files.filter("archivo_id != 2"), saved_landing.rows
    )
    assert_same_rows(filtered_df, landing.rows.filter("archivo_id IN (1, 3)"))
