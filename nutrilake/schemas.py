"""Schemas of every table that the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with its column types.

    ``key`` is the primary key; a table without one is append-only. ``lineage`` lists audit
    columns that are stored with the data and read only on request. ``options`` are passed to the Parquet writer.
    ``matched_by`` names the columns that upserts match on, if they differ from the primary key.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()
    lineage: dict[str, str] = field(default_factory=dict)
    options: dict[str, int | str] = field(default_factory=dict)
    matched_by: tuple[str, ...] = ()

    @property
    def match_key(self) -> list[str]:
        """The columns used to look up and partition rows. Updating a row never changes them."""
        return list(self.matched_by or self.key)

    @property
    def file_name(self) -> str:
        """The name of the file or folder that holds the table as plain Parquet."""
        return f"{self.name}.parquet"

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def stored_fields(self) -> dict[str, str]:
        return self.fields | self.lineage

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def typed_fields(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


# Columns required in every landed file. They appear in upper case in file headers.
RAW_COLUMNS = (
    "pcte_ide",
    "pcte_sexo",
    "pcte_fec_nac",
    "pcte_anios_en_meses",
    "pcte_peso",
    "pcte_talla",
    "pcte_ult_imc_edad_z",
    "pcte_cat_peso_edad_z",
    "pcte_cat_imc_edad_z",
    "pcte_cat_peso_longtalla_z",
    "atemed_cie10",
    "atemed_des_cie10",
    "ent_cod_prov",
    "ent_des_prov",
    "ent_cod_cant",
    "ent_des_cant",
    "ent_cod_parr",
    "ent_des_parr",
    "ent_des_tip_parr",
    "ent_id",
    "ent_ruc",
    "ent_nom",
    "ent_sim_tip_est",
    "ent_des_tip_est",
)
REQUIRED_HEADERS = tuple(name.upper() for name in RAW_COLUMNS)
# The landing area also retains the optional visit date and note columns.
RETAINED_COLUMNS = (*RAW_COLUMNS, "atemed_fecha", "atemed_nota")

ARCHIVOS = Table(
    "archivos",
    {
        "archivo_id": "bigint",
        "ruta": "string",
        "recibido": "timestamp_ntz",
        "encabezado": "array<string>",
    },
)
ATENCIONES = Table(
    "atenciones",
    typed_fields("bigint", "archivo_id", "fila")
    | typed_fields("string", *RAW_COLUMNS)
    | {"atemed_fecha": "date", "atemed_nota": "string"},
)
ENTREGAS = Table(
    "entregas", {"entrega_id": "bigint", "nombre": "string", "contenido": "string"}
)

# The store versions that inserted and last wrote a row, and the source row of that write.
LINEAGE_FIELDS = typed_fields(
    "bigint", "insert_version", "write_version", "archivo_id", "fila"
) | {"ruta": "string"}
# Ids account for most of a keyed table's size, and the default codec compresses them poorly.
COMPRESSION_OPTIONS = {"parquet.compression": "zstd"}


def _dimension_table(name: str, fields: dict[str, str]) -> Table:
    return Table(
        name,
        {"_id": "string"} | fields,
        key=("_id",),
        lineage=LINEAGE_FIELDS,
        options=COMPRESSION_OPTIONS,
    )


NINOS = _dimension_table(
    "ninos",
    {
        "sexo": "string",
        "fecha_nacimiento": "date",
        "idintervalo": "string",
        "idnivel": "string",
    },
)
CENTROS_SALUD = _dimension_table(
    "centros_salud",
    typed_fields(
        "string", "ruc", "nombre", "simbolo_tipo", "descripcion_tipo", "parroquia_id"
    ),
)
PARROQUIAS = _dimension_table(
    "parroquias", typed_fields("string", "nombre", "tipo", "canton_id")
)
CANTONES = _dimension_table(
    "cantones", typed_fields("string", "nombre", "provincia_id")
)
PROVINCIAS = _dimension_table("provincias", typed_fields("string", "nombre"))
INTERVALOS = _dimension_table("intervalos", typed_fields("string", "nombre"))
NIVELES = _dimension_table("niveles", typed_fields("string", "simbolo", "descripcion"))

# Loads match measurements on this key, although it is not necessarily unique among stored rows.
MEASUREMENT_KEY = ("nino_id", "diagnostico_id", "fecha")
MEASURES = ("edad_meses", "peso", "talla", "imc_z")
BODY_MEASURES = ("peso", "talla", "imc_z")
# Plausible weight (kg) and height (cm) for a child; other values are placeholders or use other units.
PLAUSIBLE_BODY_CONDITION = "peso BETWEEN 1 AND 100 AND talla BETWEEN 30 AND 200"
MEDICIONES = Table(
    "mediciones",
    typed_fields("string", "_id", "nino_id", "diagnostico_id")
    | {"fecha": "date"}
    | typed_fields("string", "parroquia_id", "centro_id")
    | typed_fields("double", *MEASURES),
    key=("_id",),
    lineage=LINEAGE_FIELDS | {"insert_archivo_id": "bigint"},
    options=COMPRESSION_OPTIONS,
    matched_by=MEASUREMENT_KEY,
)

# Lookup tables describe locations and classifications, so they do not grow with the number of visits.
LOOKUP_TABLES = (CENTROS_SALUD, PARROQUIAS, CANTONES, PROVINCIAS, INTERVALOS, NIVELES)
STORE_TABLES = (MEDICIONES, NINOS, *LOOKUP_TABLES)

DIAGNOSIS_COLUMNS = ("atemed_cie10", "atemed_des_cie10")
# The names and type descriptions of locations and health centres.
NAME_COLUMNS = (
    "ent_des_prov",
    "ent_des_cant",
    "ent_des_parr",
    "ent_des_tip_parr",
    "ent_nom",
    "ent_sim_tip_est",
    "ent_des_tip_est",
)
TEXT_COLUMNS = (*DIAGNOSIS_COLUMNS, *NAME_COLUMNS)
CATEGORY_COLUMNS = (
    "pcte_cat_peso_edad_z",
    "pcte_cat_imc_edad_z",
    "pcte_cat_peso_longtalla_z",
)

CLEAN_VISIT_FIELDS = (
    typed_fields("bigint", "archivo_id", "fila", "batch_seq")
    | {"sexo": "string", "nino_id": "string", "fecha_nacimiento": "date"}
    | typed_fields("double", *MEASURES)
    | typed_fields(
        "string",
        "intervalo_edad",
        "provincia_id",
        "canton_id",
        "parroquia_id",
        "centro_id",
        "ruc",
    )
    | typed_fields("string", *TEXT_COLUMNS, *CATEGORY_COLUMNS, "nivel", "quarantine")
)

# Cleaned visits quarantined by a load. Missing values are not imputed, and ``quarantine`` holds the reason.
CUARENTENA = Table(
    "cuarentena",
    CLEAN_VISIT_FIELDS | {"ruta": "string", "version": "bigint"},
    options=COMPRESSION_OPTIONS,
)

# The load ledger: one row per processed file, whether accepted or rejected.
CARGAS = Table(
    "cargas",
    {
        "archivo_id": "bigint",
        "ruta": "string",
        "batch_seq": "bigint",
        "status": "string",
        "detail": "string",
    }
    | typed_fields("bigint", "rows_read", "quarantined", "inserted", "updated")
    | {"run_number": "int", "version": "bigint"},
)

# The fourteen columns that describe a group. The six in GROUP_IDS determine the other eight.
GROUP_COLUMNS = (
    "idnivel",
    "simbolo_nivel_desnutricion",
    "descripcion_nivel_desnutricion",
    "provincia_id",
    "nombre_provincia",
    "canton_id",
    "nombre_canton",
    "parroquia_id",
    "nombre_parroquia",
    "centro_id",
    "sexo",
    "idintervalo",
    "nombre_intervalo_edad",
    "intervalo_edad_grupo",
)
GROUP_IDS = (
    "idnivel",
    "parroquia_id",
    "centro_id",
    "sexo",
    "idintervalo",
    "intervalo_edad_grupo",
)
DETAIL_FIELDS = (
    "nino_id",
    "fecha",
    "peso",
    "talla",
    "diagnostico_id",
    "edad_meses",
    "imc_z",
)
DETAIL_TYPE = (
    "array<struct<"
    + ", ".join(f"{name}: {MEDICIONES.fields[name]}" for name in DETAIL_FIELDS)
    + ">>"
)

# The denormalized view of the store: each measurement joined to all of its dimensions.
UNIDAS = Table(
    "mediciones_unidas",
    {"medicion_id": "string"}
    | {name: MEDICIONES.fields[name] for name in (*DETAIL_FIELDS, "centro_id")}
    | typed_fields(
        "string", "provincia_id", "nombre_provincia", "canton_id", "nombre_canton"
    )
    | typed_fields("string", "parroquia_id", "nombre_parroquia", "sexo")
    | {"fecha_nacimiento_nino": "date"}
    | typed_fields("string", "idintervalo", "nombre_intervalo_edad")
    | typed_fields(
        "string",
        "idnivel",
        "simbolo_nivel_desnutricion",
        "descripcion_nivel_desnutricion",
    ),
    key=("medicion_id",),
)

# One row per group, with an unbounded array of measurement details.
AGRUPADAS = Table(
    "mediciones_agrupadas",
    typed_fields("string", *GROUP_COLUMNS)
    | typed_fields("bigint", "total_ninos_unicos", "n_mediciones")
    | {"mediciones_detalle": DETAIL_TYPE},
    key=GROUP_IDS,
    # Readers load thousands of rows per batch, so only small row groups bound their memory use for large arrays.
    options={
        **COMPRESSION_OPTIONS,
        "parquet.block.size": 16 * 1024 * 1024,
        "parquet.page.size.row.check.min": 10,
        "parquet.page.size.row.check.max": 100,
    },
)

# The same groups with one row per page (``pagina``) of the detail array, to keep row size bounded.
PAGINADAS = Table(
    "mediciones_paginadas",
    typed_fields("string", *GROUP_COLUMNS)
    | typed_fields("bigint", "total_ninos_unicos", "n_mediciones", "pagina", "paginas")
    | {"mediciones_detalle": DETAIL_TYPE},
    key=(*GROUP_IDS, "pagina"),
    options=AGRUPADAS.options,
)

# Group and measurement counts for each spelling of ``sexo``, published with either AGRUPADAS or PAGINADAS.
POR_SEXO = Table(
    "grupos_por_sexo",
    {"sexo": "string"} | typed_fields("bigint", "agrupaciones", "n_mediciones"),
)
