"""Parse raw visit columns into ids, numbers, dates, cleaned text and a malnutrition level.

These transformations only add or replace columns, so Spark prunes any that a job does not use.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from nutrilake.functions.classify import (
    UNKNOWN_CATEGORY,
    UNSPECIFIED_LEVEL,
    age_band,
    malnutrition_level,
)
from nutrilake.functions.parsing import (
    parse_code,
    parse_date,
    parse_integer_id,
    parse_number,
)
from nutrilake.functions.text import clean_text
from nutrilake.operators.reshape import prevent_inlining
from nutrilake.schemas import (
    ATENCIONES,
    CATEGORY_COLUMNS,
    DIAGNOSIS_COLUMNS,
    MEASURES,
    NAME_COLUMNS,
    TEXT_COLUMNS,
)
from nutrilake.sources.landing import read_table

# Maps each parsed field to its parser and raw source column.
PARSED_FIELDS = {
    "nino_id": (parse_code, "pcte_ide"),
    "fecha_nacimiento": (parse_date, "pcte_fec_nac"),
    "edad_meses": (parse_number, "pcte_anios_en_meses"),
    "peso": (parse_number, "pcte_peso"),
    "talla": (parse_number, "pcte_talla"),
    "imc_z": (parse_number, "pcte_ult_imc_edad_z"),
    "provincia_id": (parse_code, "ent_cod_prov"),
    "canton_id": (parse_code, "ent_cod_cant"),
    "parroquia_id": (parse_code, "ent_cod_parr"),
    "centro_id": (parse_integer_id, "ent_id"),
    "ruc": (parse_code, "ent_ruc"),
}


# Cache these expressions because building them takes hundreds of JVM calls.
@cache
def _clean_column(name: str) -> Column:
    return clean_text(col(name))


@cache
def _parsed_columns() -> dict[str, Column]:
    parsed = {
        name: parser(col(raw_col)) for name, (parser, raw_col) in PARSED_FIELDS.items()
    }
    diagnosis = {name: _clean_column(name) for name in DIAGNOSIS_COLUMNS}
    categories = {
        name: coalesce(name, lit(UNKNOWN_CATEGORY)) for name in CATEGORY_COLUMNS
    }
    return parsed | diagnosis | categories | {"sexo": col("pcte_sexo")}


@cache
def _classification_columns() -> dict[str, Column]:
    return {
        "intervalo_edad": age_band(col("edad_meses")),
        "nivel": malnutrition_level(col("atemed_des_cie10")),
    }


def parse_visits(rows: DataFrame) -> DataFrame:
    """Add the parsed fields, age band and level to raw rows, clean the diagnosis and fill null categories."""
    return rows.withColumns(_parsed_columns()).withColumns(_classification_columns())


def with_clean_names(visits: DataFrame) -> DataFrame:
    """Clean the location and centre name columns present in ``visits``.

    No rule depends on these names, so jobs defer this expensive step until few rows remain.
    """
    return visits.withColumns(
        {name: _clean_column(name) for name in NAME_COLUMNS if name in visits.columns}
    )


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all landed rows, including those from invalid files."""
    return parse_visits(read_table(spark, data_dir, ATENCIONES))


def filter_visits(visits: DataFrame, condition: str) -> DataFrame:
    """Filter parsed visits without evaluating the parsing expressions twice."""
    return (
        visits.withColumn("_wanted", prevent_inlining(expr(condition)))
        .filter("_wanted")
        .drop("_wanted")
    )


def filter_graded_visits(visits: DataFrame) -> DataFrame:
    """Return the parsed visits that have a child id, a visit date and a malnutrition level."""
    dated_visits = visits.filter("pcte_ide IS NOT NULL AND atemed_fecha IS NOT NULL")
    return filter_visits(dated_visits, f"nivel != '{UNSPECIFIED_LEVEL}'")


def parse_visit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw columns of every row into ids, numbers, a birth date and an age band."""
    child_cols = ["nino_id", "fecha_nacimiento", *MEASURES, "intervalo_edad"]
    location_cols = ["provincia_id", "canton_id", "parroquia_id", "centro_id", "ruc"]
    return read_visits(spark, data_dir).select(
        "archivo_id", "fila", *child_cols, *location_cols
    )


def normalize_visit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text columns, fill null categories and derive the malnutrition level from the diagnosis."""
    visits = with_clean_names(read_visits(spark, data_dir))
    return visits.select(
        "archivo_id", "fila", *TEXT_COLUMNS, *CATEGORY_COLUMNS, "nivel"
    )
