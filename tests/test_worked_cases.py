"""Test the reports against hand-computed results for small datasets. All data is synthetic."""

from __future__ import annotations

from datetime import date

from nutrilake.plans.deliveries import load_csv_deliveries
from nutrilake.quality.centres import centre_digit_preference, centre_reporting_gaps
from nutrilake.quality.losses import missed_children, salvage_rejected_visits
from nutrilake.reports.follow_up import overdue_follow_ups
from nutrilake.reports.release import publish_protected_counts
from tests.handmade import (
    VALID_CELLS,
    HEADER,
    make_csv_text,
    make_file,
    make_measurement,
    make_visit,
    write_tables,
)
from tests.support import assert_same_rows

BIRTH_DATE = date(2021, 3, 4)


def write_single_file_landing(
    data_dir, *row_overrides: dict, **tables: list[dict]
) -> str:
    """Write landing tables for one workbook, building each row by overriding fields of a valid visit."""
    visits = [
        make_visit(1, row_num, **cells)
        for row_num, cells in enumerate(row_overrides, start=2)
    ]
    return write_tables(
        data_dir, archivos=[make_file(1, "a.xlsx")], atenciones=visits, **tables
    )


def make_visit_cells(
    child_id: str, centre_id: str | None, diagnosis: str, month: int, day: int = 1
) -> dict:
    return {
        "pcte_ide": child_id,
        "ent_id": centre_id,
        "atemed_des_cie10": diagnosis,
        "atemed_fecha": date(2022, month, day),
    }


def test_overdue_follow_ups_include_children_without_centre(spark, tmp_path):
    data_dir = write_single_file_landing(
        tmp_path,
        make_visit_cells("severe", "7", "severa", 1),
        make_visit_cells("just in time", "7", "severa", 1, 30),
        make_visit_cells("recovered", "7", "severa", 1),
        make_visit_cells("recovered", "7", "sano", 3),
        make_visit_cells("no centre", "S/N", "severa", 4),
        make_visit_cells("moderate", "8", "moderada", 3),
        make_visit_cells("mild", "8", "leve", 1),
        make_visit_cells("last of all", "8", "sano", 6),
    )
    expected = [
        ("severe", "7", "SEVERA", date(2022, 1, 1), 59 - 30),
        ("no centre", None, "SEVERA", date(2022, 4, 1), 61 - 30),
        ("moderate", "8", "MODERADA", date(2022, 3, 1), 92 - 60),
    ]
    assert_same_rows(overdue_follow_ups(spark, data_dir), expected)


def test_centre_that_stops_reporting_has_open_gap(spark, tmp_path):
    months = {"7": [1, 4, 5, 6], "8": [1, 3], None: [2]}
    data_dir = write_single_file_landing(
        tmp_path,
        *[
            make_visit_cells("1", centre_id, "sano", month, 28)
            for centre_id in months
            for month in months[centre_id]
        ],
    )
    expected = [
        ("7", date(2022, 2, 1), date(2022, 3, 1), 2, False),
        ("8", date(2022, 2, 1), date(2022, 2, 1), 1, False),
        ("8", date(2022, 4, 1), date(2022, 6, 1), 3, True),
    ]
    assert_same_rows(centre_reporting_gaps(spark, data_dir), expected)


def test_repaired_row_is_salvaged_only_without_later_duplicate(spark, tmp_path):
    data_dir = write_single_file_landing(
        tmp_path,
        {"pcte_ide": "comma", "pcte_peso": "9,5 kg"},
        {"pcte_ide": "repeated by a good row", "pcte_fec_nac": "04/03/2021"},
        {"pcte_ide": "repeated by a good row"},
        {"pcte_ide": "mended twice", "pcte_fec_nac": "04/03/2021"},
        {"pcte_ide": "mended twice", "pcte_fec_nac": "44259"},
        {"pcte_ide": "no age", "pcte_anios_en_meses": None},
        {"pcte_ide": "beyond help", "pcte_peso": "s/d"},
    )
    expected = [
        (2, "null_measure", "comma", BIRTH_DATE, 18.0, 9.5),
        (6, "null_key", "mended twice", BIRTH_DATE, 18.0, 9.5),
        (7, "null_age_band", "no age", BIRTH_DATE, 17.0, 9.5),
    ]
    columns = [
        "fila",
        "rejected_for",
        "nino_id",
        "fecha_nacimiento",
        "edad_meses",
        "peso",
    ]
    assert_same_rows(salvage_rejected_visits(spark, data_dir).select(columns), expected)


def test_missed_children_are_diagnosed_but_neither_loaded_nor_stored(spark, tmp_path):
    data_dir = write_single_file_landing(
        tmp_path,
        make_visit_cells("displaced", "7", "severa", 1),
        make_visit_cells("displaced", "7", "leve", 2) | {"pcte_peso": None},
        make_visit_cells("loaded", "7", "leve", 1),
        make_visit_cells("healthy", "7", "sano", 1),
        make_visit_cells("stored", None, "leve", 1),
        ninos=[{"_id": "stored"}],
    )
    expected = [("displaced", "SEVERA", date(2022, 2, 1), 2, "duplicate,null_measure")]
    assert_same_rows(missed_children(spark, data_dir), expected)


def test_digit_preference_is_0_for_uniform_digits_and_100_for_constant_digit(
    spark, tmp_path
):
    rows = [
        make_measurement(str(n), "1", centro_id="7", peso=9 + n / 10, talla=70.0 + n)
        for n in range(10)
    ]
    row_in_grams = make_measurement(
        "grams", "1", centro_id="7", peso=9000.0, talla=70.3
    )
    result_df = centre_digit_preference(
        spark, write_tables(tmp_path, mediciones=[*rows, row_in_grams])
    )
    assert_same_rows(
        result_df, [("7", "peso", 10, 0.2, 0.0), ("7", "talla", 10, 1.0, 100.0)]
    )


def test_deliveries_load_in_filename_order(spark, tmp_path):
    contents = {
        "b.csv": make_csv_text(
            HEADER,
            [VALID_CELLS, VALID_CELLS | {"pcte_ide": "102", "ent_cod_parr": None}],
        ),
        "a.csv": make_csv_text(HEADER[::-1], [VALID_CELLS, VALID_CELLS]),
        "c.csv": None,
        "d.txt": make_csv_text(HEADER, [VALID_CELLS]),
    }
    deliveries = [
        {"entrega_id": n, "nombre": name, "contenido": contents[name]}
        for n, name in enumerate(contents)
    ]
    expected = [
        (1, "a.csv", 1, "ok", 2, 0, 1, 0, None),
        (0, "b.csv", 2, "ok", 2, 1, 0, 1, None),
        (2, "c.csv", 3, "unreadable", 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        load_csv_deliveries(spark, write_tables(tmp_path, entregas=deliveries)),
        expected,
    )


def test_small_cells_are_rolled_up_or_suppressed(spark, tmp_path):
    children_by_parish = {
        "p1": "aab",
        "p2": "c",
        "p3": "d",
        "p4": "e",
        "p5": "f",
        "unknown": "g",
        None: "hz",
    }
    canton_by_parish = {"p1": "c1", "p2": "c1", "p3": "c1", "p4": "c2", "p5": "c3"}
    child_parish_pairs = [
        (child, parish)
        for parish, children in children_by_parish.items()
        for child in children
    ] + [(None, "p2")]
    data_dir = write_tables(
        tmp_path,
        mediciones=[
            make_measurement(str(n), child, parroquia_id=parish)
            for n, (child, parish) in enumerate(child_parish_pairs)
        ],
        ninos=[{"_id": "z", "sexo": "alone in its class"}],
        parroquias=[
            {"_id": parish, "canton_id": canton}
            for parish, canton in canton_by_parish.items()
        ],
        cantones=[
            {"_id": canton, "provincia_id": "north"} for canton in ("c1", "c2", "c3")
        ],
        provincias=[{"_id": "north"}],
    )
    published_df = publish_protected_counts(spark, data_dir, k=2).drop(
        "idnivel", "sexo", "idintervalo"
    )
    expected = [
        ("parroquia", "p1", 2, 3),
        ("canton", "c1", 2, 2),
        ("provincia", "north", 2, 2),
        ("total", None, 2, 2),
    ]
    assert_same_rows(published_df, expected)
