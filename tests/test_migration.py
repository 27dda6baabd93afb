"""Tests for migrating the legacy loader's documents. All documents are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from nutrilake.cli import main
from nutrilake.plans.grouping import load_and_group
from nutrilake.schemas import (
    CENTROS_SALUD,
    INTERVALOS,
    MEDICIONES,
    NINOS,
    NIVELES,
    STORE_TABLES,
)
from nutrilake.sources.store import read_store
from tests.handmade import make_file, make_visit, write_tables
from tests.support import assert_same_rows

BIRTH_DATE = date(2021, 3, 4)
BASE_MEASUREMENT = {
    "diagnostico_id": "E441",
    "fecha": "2021-03-04T00:00:00",
    "parroquia_id": 111,
    "centro_id": 7,
}
OLD = {
    "mediciones": [
        BASE_MEASUREMENT
        | {"_id": "m.0", "nino_id": "101.0", "peso": 5, "imc_z": math.nan}
    ],
    "ninos": [
        {"_id": "101.00", "sexo": "later"},
        {
            "_id": "101.0",
            "sexo": "Mujer",
            "fecha_nac": "2021-03-04T00:00:00.000Z",
            "idnivel": "00LEV",
        },
    ],
    "centros_salud": [
        {"_id": 7, "ruc": "nan", "parroquia_id": 111},
        {"_id": "007", "ruc": "1.0"},
    ],
    "intervalos": [{"_id": "000-1", "descripcion": "0-12 meses"}],
    "niveles": [{"_id": "00LEV", "descripcion": "LEVE"}],
}


def test_migrates_legacy_documents_and_supports_subsequent_loads(spark, tmp_path):
    legacy_dir = tmp_path / "old"
    store_dir = str(tmp_path / "new")
    legacy_dir.mkdir()
    for table in STORE_TABLES:
        (legacy_dir / table.name).write_text(
            "\n".join(map(json.dumps, OLD.get(table.name, [])))
        )
    command = ["migrate", "--input", str(legacy_dir), "--store", store_dir]
    main(command)

    store = read_store(spark, store_dir)
    assert_same_rows(
        store.read(MEDICIONES),
        [("m.0", "101", "E441", BIRTH_DATE, "111", "7", None, 5.0, None, None)],
    )
    assert_same_rows(store.read(NINOS), [("101", "Mujer", BIRTH_DATE, None, "00LEV")])
    centres_df = store.read(CENTROS_SALUD).select("_id", "ruc", "parroquia_id")
    assert_same_rows(centres_df, [("7", None, "111"), ("007", "1.0", None)])
    assert_same_rows(store.read(INTERVALOS), [("000-1", "0-12 meses")])
    assert_same_rows(store.read(NIVELES), [("00LEV", "LEV", "LEVE")])
    with pytest.raises(FileExistsError):
        main(command)

    write_tables(
        tmp_path / "new",
        archivos=[make_file(1, "a.xlsx")],
        atenciones=[make_visit(1, 2)],
    )
    assert_same_rows(
        load_and_group(spark, store_dir).select("mediciones_detalle.peso"), [([9.5],)]
    )
