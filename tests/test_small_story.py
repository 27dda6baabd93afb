"""Test the queries against hand-computed results for six visits and three stored measurements. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from nutrilake.catalog import QUERIES
from tests.handmade import HEADER, make_file, make_measurement, make_visit, write_tables
from tests.support import assert_same_rows

BORN = date(2021, 3, 4)
FIRST = date(2022, 1, 1)
ELEVENTH = date(2022, 1, 11)
LEAP_DAY = date(2020, 2, 29)
SECOND_YEAR = "13-24 meses"
OLDEST = "Mayor a 60 meses"

SEVERE_CELLS = {
    "atemed_cie10": "E43",
    "atemed_des_cie10": "severa",
    "pcte_peso": "8",
    "pcte_talla": "76",
}
IMPROVED_CELLS = {"pcte_ide": "101.0", "pcte_peso": "9", "ent_nom": "Centro Dos"}
BASE_MEASUREMENT = {
    "parroquia_id": "111",
    "centro_id": "7",
    "edad_meses": 18.0,
    "talla": 78.0,
}
TABLES = {
    "archivos": [
        make_file(1, "a.xlsx"),
        make_file(2, "b.xlsx"),
        make_file(3, "c.bak", [" PCTE_IDE", *HEADER[2:], "X", "X"]),
    ],
    "atenciones": [
        make_visit(1, 2, **SEVERE_CELLS, atemed_fecha=FIRST, pcte_ult_imc_edad_z="-3"),
        make_visit(
            1,
            3,
            pcte_ide="102",
            atemed_fecha=FIRST,
            pcte_peso="s/d",
            pcte_sexo="Hombre",
        ),
        make_visit(
            1,
            4,
            pcte_ide="102",
            atemed_fecha=FIRST,
            pcte_ult_imc_edad_z=None,
            pcte_cat_imc_edad_z=None,
        ),
        make_visit(1, 5, pcte_ide="103", atemed_des_cie10="sano"),
        make_visit(2, 2, **IMPROVED_CELLS, atemed_fecha=ELEVENTH),
        make_visit(3, 2, **IMPROVED_CELLS, atemed_fecha=ELEVENTH),
    ],
    "mediciones": [
        make_measurement("m1", "101", **BASE_MEASUREMENT, peso=7.0, imc_z=-1.5),
        make_measurement("m2", "101", **BASE_MEASUREMENT, peso=9.0, imc_z=math.nan),
        make_measurement("m3", "900", parroquia_id="404", peso=20.0),
    ],
    "ninos": [
        {
            "_id": "101",
            "sexo": "Mujer",
            "fecha_nacimiento": LEAP_DAY,
            "idintervalo": "000-1",
            "idnivel": "00SEV",
        },
        {"_id": "500", "sexo": "Hombre", "idnivel": "00LEV"},
    ],
    "centros_salud": [
        {
            "_id": "7",
            "simbolo_tipo": "H",
            "descripcion_tipo": "HOSPITAL",
            "parroquia_id": "111",
        }
    ],
    "parroquias": [{"_id": "111", "nombre": "VIEJA", "canton_id": "11"}],
    "cantones": [{"_id": "11", "nombre": "VALLE", "provincia_id": "1"}],
    "provincias": [{"_id": "1", "nombre": "NORTE"}, {"_id": "2", "nombre": "SUR"}],
    "intervalos": [{"_id": "000-1", "nombre": "0-12 meses"}],
    "niveles": [{"_id": "00SEV", "simbolo": "SEV", "descripcion": "SEVERA"}],
}

# Maps each query name to the columns to select (with an optional WHERE filter) and the expected rows.
EXPECTED = {
    "validate_batches": (
        "*",
        [(1, "a.xlsx", 1, 4, "ok", None), (2, "b.xlsx", 2, 1, "ok", None)],
    ),
    "parse_visit_fields": (
        "nino_id, peso, intervalo_edad WHERE archivo_id = 2",
        [("101", 9.0, SECOND_YEAR)],
    ),
    "normalize_visit_text": (
        "atemed_cie10, ent_nom, pcte_cat_imc_edad_z, nivel WHERE fila = 4",
        [("E441", "CENTRO UNO", "DESCONOCIDO", "LEVE")],
    ),
    "dedupe_visits_keep_last": (
        "archivo_id, fila, copies",
        [(1, 2, 1), (1, 4, 2), (1, 5, 1), (2, 2, 1), (3, 2, 1)],
    ),
    "clean_visits": (
        "fila, imc_z, nivel",
        [(2, -3.0, "SEVERA"), (4, -3.0, "LEVE"), (2, -1.5, "LEVE")],
    ),
    "rejected_visits": (
        "*",
        [
            (1, 3, "102", "duplicate"),
            (1, 5, "103", "unspecified_level"),
            (3, 2, "101.0", "file_skipped"),
        ],
    ),
    "cleaning_funnel": (
        "*",
        [(1, 4, 1, 0, 0, 1, 0, 2, 0.5), (2, 1, 0, 0, 0, 0, 0, 1, 1.0)],
    ),
    "batch_medians": (
        "measure, n_values, n_missing, median_value WHERE archivo_id = 1",
        [
            ("edad_meses", 2, 0, 18.0),
            ("peso", 2, 0, 8.75),
            ("talla", 2, 0, 77.0),
            ("imc_z", 1, 1, -3.0),
        ],
    ),
    "diagnosis_catalog": (
        "*",
        [
            ("E43", "SEVERA", "SEVERA", 1, 1, 1),
            ("E441", "DESNUTRICIÓN LEVE", "LEVE", 4, 2, 1),
            ("E441", "SANO", "NO ESPECIFICADA", 1, 1, 1),
        ],
    ),
    "upsert_measurements": (
        "stored_id, nino_id, peso, outcome",
        [
            ("m1", "101", 9.0, "updated"),
            ("m2", "101", 9.0, "kept"),
            ("m3", "900", 20.0, "kept"),
            (None, "101", 8.0, "inserted"),
            (None, "102", 9.5, "inserted"),
        ],
    ),
    "upsert_children": (
        "nino_id, fecha_nacimiento, idnivel, outcome",
        [
            ("101", BORN, "00LEV", "updated"),
            ("102", BORN, "00LEV", "inserted"),
            ("500", None, "00LEV", "kept"),
        ],
    ),
    "upsert_centres": (
        "*",
        [("7", "0099", "CENTRO DOS", "C1", "CENTRO", "111", "updated")],
    ),
    "upsert_geography": (
        "member_id, nombre, parent_id, outcome",
        [("111", "RÍO", "11", "updated"), ("11", "VALLE", "1", "updated")]
        + [("1", "NORTE", None, "updated"), ("2", "SUR", None, "kept")],
    ),
    "upsert_bands_and_levels": (
        "member_id, outcome",
        [
            ("000-1", "kept"),
            ("0013-", "inserted"),
            ("00SEV", "updated"),
            ("00LEV", "inserted"),
        ],
    ),
    "reload_batches": ("*", [(1, "ok", 2, 0, 0, 2), (2, "ok", 0, 1, 0, 1)]),
    "measurement_change_feed": (
        "stored_id, changed_fields, old_peso, new_peso",
        [("m1", "peso", 7.0, 9.0)],
    ),
    "child_status_history": (
        "version_no, idintervalo, idnivel, states, from_batch_seq, to_batch_seq WHERE nino_id = '101'",
        [
            (1, "000-1", "00SEV", 1, 0, 1),
            (2, "0013-", "00SEV", 1, 1, 2),
            (3, "0013-", "00LEV", 1, 2, None),
        ],
    ),
    "compact_measurements": (
        "medicion_id, peso, copies",
        [("m1", 7.0, 2), ("m3", 20.0, 1)],
    ),
    "join_measurements": (
        "medicion_id, imc_z, parroquia_id, nombre_provincia, simbolo_nivel_desnutricion",
        [
            ("m1", -1.5, "111", "NORTE", "SEV"),
            ("m2", None, "111", "NORTE", "SEV"),
            ("m3", None, None, None, None),
        ],
    ),
    "recalculate_age": (
        "edad_meses_calculada, diferencia",
        [(12, 6.0), (12, 6.0), (None, None)],
    ),
    "group_totals": ("*", [(2, 1.5)]),
    "top_levels_by_groups": ("*", [(1, "00SEV", "SEVERA", 1), (2, None, None, 1)]),
    "sex_distribution_by_groups": ("*", [(1, "Mujer", 1), (2, None, 1)]),
    "largest_groups": (
        "posicion, total_ninos_unicos, mediciones_detalle.peso",
        [(1, 1, [7.0, 9.0]), (2, 1, [20.0])],
    ),
    "refresh_changed_groups": (
        "idnivel, outcome, old_mediciones, new_mediciones, old_ninos, new_ninos",
        [("00SEV", "removed", 2, 0, 1, 0), ("00LEV", "added", 0, 4, 0, 2)],
    ),
    "measurements_by_centre_type": (
        "*",
        [("H", "HOSPITAL", "00SEV", 1, 1, 2), (None, None, None, 0, 1, 1)],
    ),
    "header_drift_report": (
        "*",
        [
            (3, "PCTE_IDE", "padded", 1),
            (3, "PCTE_SEXO", "missing", 0),
            (3, "X", "extra", 2),
            (3, "X", "repeated", 2),
        ],
    ),
    "column_null_profile": (
        "* WHERE non_null < n_rows",
        [
            (1, "pcte_ult_imc_edad_z", 4, 3, 2, False),
            (1, "pcte_cat_imc_edad_z", 4, 3, 1, False),
        ],
    ),
    "parse_failure_report": ("*", [("pcte_peso", "s/d", 1, 1, 1 / 6)]),
    "duplicate_batches": ("*", [(3, "c.bak", 2, 1)]),
    "dimension_conflicts": (
        "*",
        [("centros_salud", "7", "ent_nom", 2, 3, "CENTRO UNO", 2)],
    ),
    "conflicting_child_records": ("*", [("102", 1, 2, BORN, BORN, 2, 1)]),
    "store_integrity_audit": (
        "* WHERE null_rows + orphan_rows + unused_targets > 0",
        [
            ("mediciones.nino_id", 3, 0, 1, 1, 1),
            ("mediciones.centro_id", 3, 1, 0, 0, 0),
            ("mediciones.parroquia_id", 3, 0, 1, 1, 0),
            ("cantones.provincia_id", 1, 0, 0, 0, 1),
            ("ninos.idintervalo", 2, 1, 0, 0, 0),
            ("ninos.idnivel", 2, 0, 1, 1, 0),
        ],
    ),
    "band_mismatch_matrix": (
        "*",
        [("000-1", SECOND_YEAR, 2, 1, 0, False), (None, OLDEST, 1, 1, 1, None)],
    ),
    "geography_rollup": (
        "area_level, provincia_id, n_mediciones, children, severe_children WHERE area_level IN ('provincia', 'total')",
        [
            ("provincia", "1", 2, 1, 1),
            ("provincia", None, 1, 1, 0),
            ("total", None, 3, 2, 1),
        ],
    ),
    "level_age_sex_cube": (
        "* WHERE rolled_up >= 6",
        [
            (6, None, None, "Mujer", 2, 1),
            (6, None, None, None, 1, 1),
            (7, None, None, None, 3, 2),
        ],
    ),
    "top_parishes_by_severe_children": ("*", [("1", 1, "111", "VIEJA", 1, 1, 1.0)]),
    "anthropometry_summary": (
        "measure, n_values, min_value, median_value, max_value WHERE idnivel = '00SEV'",
        [
            ("peso", 2, 7.0, 8.0, 9.0),
            ("talla", 2, 78.0, 78.0, 78.0),
            ("imc_z", 1, -1.5, -1.5, -1.5),
        ],
    ),
    "parish_prevalence": ("*", [("111", 2022, 3, 1, 0, 1, 2 / 3)]),
    "category_level_crosstab": (
        "categoria, severe, moderate, mild, n_rows WHERE indicador = 'pcte_cat_imc_edad_z'",
        [("Normal", 1, 0, 1, 2), ("DESCONOCIDO", 0, 0, 1, 1)],
    ),
    "level_transitions": ("*", [("SEVERA", "LEVE", 1, 1, 10.0, 1.0)]),
    "child_growth_velocity": ("*", [("101", ELEVENTH, FIRST, 10, 100.0, 0.2, False)]),
    "fit_weight_for_height": ("*", [("Mujer", "00SEV", 2, None, None, None)]),
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("story"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, story_dir, name):
    selection, expected = EXPECTED[name]
    columns, _, condition = selection.partition(" WHERE ")
    assert_same_rows(
        QUERIES[name](spark, story_dir)
        .filter(condition or "true")
        .select(columns.split(", ")),
        expected,
    )
