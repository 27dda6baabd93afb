"""Small test datasets. All IDs, names and measurements are synthetic, and many values are deliberately invalid."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nutrilake.schemas import (
    ARCHIVOS,
    ATENCIONES,
    ENTREGAS,
    RAW_COLUMNS,
    REQUIRED_HEADERS,
    STORE_TABLES,
    Table,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# These characters sort in opposite orders by code point and by UTF-16 code unit.
EMOJI = "\N{BABY}"
CIRCLE = "\N{HALFWIDTH WHITE CIRCLE}"
HEADER = list(REQUIRED_HEADERS)

VALID_CELLS = {
    "pcte_ide": "101",
    "pcte_sexo": "Mujer",
    "pcte_fec_nac": "2021-03-04",
    "pcte_anios_en_meses": "18",
    "pcte_peso": "9.5",
    "pcte_talla": "78",
    "pcte_ult_imc_edad_z": "-1.5",
    "pcte_cat_peso_edad_z": "Normal",
    "pcte_cat_imc_edad_z": "Normal",
    "pcte_cat_peso_longtalla_z": "Normal",
    "atemed_cie10": "E44.1",
    "atemed_des_cie10": "Desnutrición leve",
    "ent_cod_prov": "1",
    "ent_des_prov": "Norte",
    "ent_cod_cant": "11",
    "ent_des_cant": "Valle",
    "ent_cod_parr": "111",
    "ent_des_parr": "Río",
    "ent_des_tip_parr": "Rural",
    "ent_id": "7",
    "ent_ruc": "0099.0",
    "ent_nom": "Centro Uno",
    "ent_sim_tip_est": "C-1",
    "ent_des_tip_est": "Centro",
    "atemed_fecha": date(2022, 9, 1),
}

EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12 ",
    "12,5",
    "nan",
    "1e999",
    "Infinity",
    "5.",
    ".5",
    "1E1",
    "-0",
    "-99",
    "12.5",
    "61",
    "1d",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "nan",
    " NaN ",
    "nan.",
    "- x -",
    f"{NBSP}Peñas\t",
    "Straße ½",
    "a_b",
    "e\N{COMBINING TILDE}",
]
EDGE_CASE_CELLS = {
    "pcte_ide": [
        None,
        "",
        ".0",
        "101.00",
        "101 ",
        "0101",
        "101.0\n",
        "TMP-1",
        "a|b",
        EMOJI,
        CIRCLE,
    ],
    "pcte_sexo": [None, "", "Hombre", "HOMBRE", f"Mujer{NBSP}", "Hombre"],
    "pcte_fec_nac": [
        None,
        "",
        "2021-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "04/03/2021",
        "2021-3-4",
    ]
    + [
        "2021-03-04 00:00:00",
        "2021-03-04 24:00:00",
        "2021-03-04\n",
        "2020-02-29 23:59:59",
        "44259",
    ],
    "atemed_cie10": [None, "", "e43", "E44.0", "E441", "nan"],
    "atemed_des_cie10": [
        None,
        "sano",
        "leve o SEVERA",
        "mo-de-ra-da",
        "releve",
        "x\n" * 2000 + "severa",
        "Moderada",
    ],
    "ent_cod_prov": [None, "", "1.0", "2", "9"],
    "ent_cod_cant": [None, "", "11.0", "12", "99"],
    "ent_cod_parr": [None, "", "111.0", "112", "113", "999"],
    "ent_id": [None, "S/N", "7.0", " 8 ", "009", "1e1", "-0", "1e15", "1e300"],
    "ent_ruc": [None, "", "12.0.0"],
    **dict.fromkeys(
        ["pcte_anios_en_meses", "pcte_peso", "pcte_talla", "pcte_ult_imc_edad_z"],
        EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        [name for name in RAW_COLUMNS if "_cat_" in name],
        [None, "", "normal ", "Delgadez"],
    ),
    **dict.fromkeys(
        [
            name
            for name in RAW_COLUMNS
            if name.startswith(("ent_des", "ent_nom", "ent_sim"))
        ],
        EDGE_CASE_NAMES,
    ),
}


def _write(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.fields.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_visits(path: Path, rows: list[dict]) -> None:
    _write(path, ATENCIONES, rows)


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all landing and store tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in (ARCHIVOS, ATENCIONES, ENTREGAS, *STORE_TABLES):
        _write(output_dir / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(output_dir)


def make_file(
    archivo_id: int, ruta: str, header: list | None = HEADER, day: int = 0
) -> dict:
    received_at = datetime(2024, 1, 1) + timedelta(day)
    return {
        "archivo_id": archivo_id,
        "ruta": ruta,
        "recibido": received_at,
        "encabezado": header,
    }


def make_visit(archivo_id: int, fila: int, **cells) -> dict:
    return VALID_CELLS | cells | {"archivo_id": archivo_id, "fila": fila}


def make_measurement(_id: str, nino_id: str | None, **overrides) -> dict:
    """Build a stored measurement whose default key matches a valid visit for the same child."""
    return {
        "_id": _id,
        "nino_id": nino_id,
        "diagnostico_id": "E441",
        "fecha": date(2021, 3, 4),
    } | overrides


def make_csv_text(
    header: list[str], visits: list[dict], line_terminator: str = "\n", **csv_options
) -> str:
    buffer = io.StringIO()
    records = [[row.get(name.strip().lower()) for name in header] for row in visits]
    csv.writer(buffer, lineterminator=line_terminator, **csv_options).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Build landing and store tables with nulls, duplicates, orphaned foreign keys, boundary values and child ID skew."""
    rng = random.Random(seed)
    return (
        _make_edge_case_landing(rng)
        | _make_edge_case_store(rng)
        | {"entregas": _make_edge_case_deliveries(rng)}
    )


def _make_edge_case_visit(rng: random.Random, archivo_id: int, fila: int) -> dict:
    child_id = "999" if rng.random() < 1 / 3 else str(rng.randrange(100, 160))
    base_cells = {
        "pcte_ide": child_id + rng.choice(["", ".0"]),
        "pcte_fec_nac": (
            f"2021-03-04 00:00:{rng.randrange(60):02d}"
            if child_id == "999"
            else "2021-03-04"
        ),
        "pcte_anios_en_meses": rng.choice(
            ["12", "18", "18", "24", "24.01", "36", "60"]
        ),
        "pcte_peso": f"{rng.uniform(7, 14):.1f}",
        "pcte_ult_imc_edad_z": f"{rng.uniform(-4, 1):.2f}",
        "atemed_fecha": (
            None
            if rng.random() < 0.05
            else date(2022, 12, 10) + timedelta(rng.randrange(40))
        ),
    }
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_CELLS.items()
        if rng.random() < 0.2
    }
    return make_visit(archivo_id, fila, **(base_cells | overrides))


def _make_edge_case_landing(rng: random.Random) -> dict[str, list[dict]]:
    headers = {
        "in/b.xlsx": HEADER,
        "in/B.xlsx": [f"{NBSP}{name}\t" for name in reversed(HEADER)],
        "in/Última.xlsx": [*HEADER, None, None, "", "extra"],
        f"in/{EMOJI}.xlsx": HEADER,
        f"in/{CIRCLE}.xlsx": HEADER,
        "in/skipped.XLSX": HEADER,
        "in/unreadable.xlsx": None,
        "in/twice.xlsx": [*HEADER[1:], " ENT_ID", "", " ", "ENT_ID"],
        "in/lacking.xlsx": [*HEADER[2:], "pcte_ide"],
        "in/no names.xlsx": [],
    }
    column_overrides = {
        "in/fraction.xlsx": {"ent_id": "2.5", "ent_nom": None},
        "in/blank.xlsx": {"pcte_sexo": None, "ent_id": "S/N"},
        "in/no tax number, no z.xlsx": {"ent_ruc": None, "pcte_ult_imc_edad_z": ""},
        "in/all healthy.xlsx": {"atemed_des_cie10": "sano"},
    }
    paths = [*headers, *column_overrides]
    files = [
        make_file(n, path, headers.get(path, HEADER), rng.randrange(90))
        for n, path in enumerate(paths, start=-1)
    ]
    rows = [
        _make_edge_case_visit(rng, entry["archivo_id"], fila)
        | column_overrides.get(entry["ruta"], {})
        for entry in files
        for fila in range(2, 160 if entry["archivo_id"] < 3 else 20)
    ]
    source_rows = [row for row in rows if row["archivo_id"] == 3]
    rows += [
        row | {"archivo_id": 20, "fila": row["fila"] * 10**11, "atemed_nota": "copy"}
        for row in source_rows
    ]
    rows += [row | {"archivo_id": 21, "fila": -row["fila"]} for row in source_rows]
    rows += [
        row | {"archivo_id": unlisted_id}
        for row in source_rows
        for unlisted_id in (22, 99)
    ]
    files += [
        make_file(20, "in/a copy.xlsx", day=95),
        make_file(21, "in/reversed.xlsx"),
    ]
    files += [make_file(22, "z.bak"), make_file(23, "in/empty.xlsx")]
    rng.shuffle(rows)
    return {"archivos": files, "atenciones": rows}


def _make_edge_case_store(rng: random.Random) -> dict[str, list[dict]]:
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def sample_measurement(low: float, high: float) -> float | None:
        return sample_value(
            round(rng.uniform(low, high), 1),
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -0.5,
            high * 1000,
        )

    same_name_parish_ids = ["111", "114", "115", "116", "117", "118", "119"]
    month_ends = [
        date(2020, 2, 29),
        date(2021, 1, 31),
        date(2021, 2, 28),
        date(2020, 3, 30),
    ]
    measurements = [
        {
            "_id": f"{rng.choice('aZé')}{number}",
            "nino_id": sample_value(
                rng.choice(["999", *map(str, rng.sample(range(80, 140), 2))]),
                None,
                "",
                "101.0",
            ),
            "diagnostico_id": sample_value("E441", None, "", "E43"),
            "fecha": sample_value(date(2021, 3, 4), None, date(1, 1, 1), *month_ends),
            "parroquia_id": sample_value(
                rng.choice(sorted([*same_name_parish_ids, "112"])), None, "", "113"
            ),
            "centro_id": sample_value("7", None, "", "7.0", "8"),
            "edad_meses": sample_measurement(11, 14),
            "peso": sample_measurement(7, 14),
            "talla": sample_measurement(60, 90),
            "imc_z": sample_measurement(-4, 1),
        }
        for number in range(500)
    ]
    children = [
        {
            "_id": child_id,
            "sexo": sample_value(rng.choice(["Mujer", "Hombre"]), None, "", "mujer"),
            "fecha_nacimiento": sample_value(rng.choice(month_ends), None),
            "idintervalo": sample_value("0013-", None, "000-1", "0025-", "nope"),
            "idnivel": sample_value(
                rng.choice(["00SEV", "00MOD", "00LEV"]), None, "00sev"
            ),
        }
        for child_id in ["", "999", f"1{EMOJI}1", *map(str, range(85, 130))]
    ]
    parishes = [
        {"_id": code, "nombre": "RÍO", "tipo": "RURAL", "canton_id": "11"}
        for code in same_name_parish_ids
    ]
    return {
        "mediciones": [
            *measurements,
            {"_id": "blank 1"},
            {"_id": "blank 2"},
            measurements[0] | {"_id": "copy"},
        ],
        "ninos": children,
        "centros_salud": [
            {"_id": "7", "simbolo_tipo": "", "parroquia_id": "404"},
            {"_id": "8"},
            {"_id": "retired"},
        ],
        "parroquias": [
            *parishes,
            {"_id": "112", "canton_id": "404"},
            {"_id": "retired"},
        ],
        "cantones": [
            {"_id": "11", "nombre": "OLD", "provincia_id": "1"},
            {"_id": "13", "nombre": ""},
        ],
        "provincias": [{"_id": "1", "nombre": "NORTE"}, {"_id": "3"}],
        "intervalos": [
            {"_id": "0013-", "nombre": "old name"},
            {"_id": "000-1", "nombre": "0-12 meses"},
        ],
        "niveles": [
            {"_id": "00SEV", "simbolo": "SEV", "descripcion": "SEVERA"},
            {"_id": "00LEV"},
        ],
    }


def _make_edge_case_deliveries(rng: random.Random) -> list[dict]:
    csv_edge_cases = [
        'say "hi"',
        '"',
        "a,b",
        "two\r\nlines",
        "\n\n",
        " ",
        "back\\slash",
        '","',
        "#1",
    ]
    visits = [
        _make_edge_case_visit(rng, 0, 0) | {"ent_nom": rng.choice(csv_edge_cases)}
        for _ in range(40)
    ]
    ragged_csv = (
        make_csv_text(HEADER, visits[:2])
        + '\n\r\n101,Mujer\r\n""\n \n'
        + ",".join("x" * 40)
        + "\n,,\n102"
    )
    file_contents = {
        "plain.csv": make_csv_text(HEADER, visits),
        "_móvil 100% a+b: [x]/../y.csv": BOM
        + make_csv_text([f" {name}{NBSP}" for name in HEADER[::-1]], visits, "\r\n"),
        "quoted.csv": BOM
        + "\n"
        + make_csv_text(["", *HEADER, "two\nlines"], visits, quoting=csv.QUOTE_ALL),
        "ragged.csv": ragged_csv,
        "header only.csv": ",".join(HEADER),
        "lacking.csv": make_csv_text(HEADER[1:], visits),
        "twice.csv": make_csv_text([*HEADER, "", " "], visits),
        "blank.csv": "",
        "failed.csv": None,
        "other.CSV": make_csv_text(HEADER, visits),
    }
    return [
        {"entrega_id": n, "nombre": name, "contenido": text}
        for n, (name, text) in enumerate(file_contents.items(), -2)
    ]
