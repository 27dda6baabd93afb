"""Join measurements to the dimension tables of the store's snowflake schema.

    measurement -> parish -> canton -> province
    measurement -> child -> age band, level

Left joins preserve every measurement: an unmatched key yields nulls for that dimension and those joined through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nutrilake.functions.classify import grouping_band, completed_months_between
from nutrilake.operators.lookup import lookup_join
from nutrilake.schemas import (
    CANTONES,
    INTERVALOS,
    MEDICIONES,
    NINOS,
    NIVELES,
    PARROQUIAS,
    PROVINCIAS,
    UNIDAS,
    Table,
)
from nutrilake.sources.store import read_store
from nutrilake.sources.tables import TableReader


def join_dimension(
    rows: DataFrame, store: TableReader, table: Table, join_key: str, **attributes: str
) -> DataFrame:
    """Left join ``table``, adding ``attributes`` given as ``alias=column``. Unmatched join keys are set to null."""
    attribute_exprs = [f"{column} AS {alias}" for alias, column in attributes.items()]
    dimension = store.read(table).selectExpr(
        f"_id AS {join_key}", "_id AS _matched", *attribute_exprs
    )
    return (
        lookup_join(rows, dimension, [join_key])
        .drop(join_key)
        .withColumnRenamed("_matched", join_key)
    )


def read_child_attributes(store: TableReader, *attributes: str) -> DataFrame:
    """Read the stored children, keyed by ``nino_id``, with the given columns or SQL expressions."""
    return store.read(NINOS).selectExpr("_id AS nino_id", *attributes)


def with_child_attributes(
    rows: DataFrame, store: TableReader, *attributes: str
) -> DataFrame:
    """Add the child's stored attributes. ``nino_id`` is preserved even if it has no match."""
    return lookup_join(
        rows,
        read_child_attributes(store, *attributes),
        ["nino_id"],
        typical=store.read_or_empty(MEDICIONES),
    )


def with_geography(rows: DataFrame, store: TableReader) -> DataFrame:
    """Resolve ``parroquia_id`` to the ids and names of the parish, its canton and its province."""
    rows = join_dimension(
        rows,
        store,
        PARROQUIAS,
        "parroquia_id",
        nombre_parroquia="nombre",
        canton_id="canton_id",
    )
    rows = join_dimension(
        rows,
        store,
        CANTONES,
        "canton_id",
        nombre_canton="nombre",
        provincia_id="provincia_id",
    )
    return join_dimension(
        rows, store, PROVINCIAS, "provincia_id", nombre_provincia="nombre"
    )


def with_band_and_level(rows: DataFrame, store: TableReader) -> DataFrame:
    """Resolve ``idintervalo`` and ``idnivel`` to their stored names."""
    rows = join_dimension(
        rows, store, INTERVALOS, "idintervalo", nombre_intervalo_edad="nombre"
    )
    level_attributes = {
        "simbolo_nivel_desnutricion": "simbolo",
        "descripcion_nivel_desnutricion": "descripcion",
    }
    return join_dimension(rows, store, NIVELES, "idnivel", **level_attributes)


def with_measurement_age_band(measurements: DataFrame) -> DataFrame:
    """Add the age band for the age at measurement, which may differ from the band stored on the child."""
    return measurements.withColumn(
        "intervalo_edad_grupo", grouping_band(col("edad_meses"))
    )


def build_denormalized_view(store: TableReader) -> DataFrame:
    """Return every measurement joined to all of its dimensions."""
    rows = with_child_attributes(
        store.read(MEDICIONES),
        store,
        "sexo",
        "fecha_nacimiento",
        "idintervalo",
        "idnivel",
    )
    rows = with_band_and_level(with_geography(rows, store), store)
    renamed = rows.withColumnsRenamed(
        {"_id": "medicion_id", "fecha_nacimiento": "fecha_nacimiento_nino"}
    )
    return renamed.select(*UNIDAS.columns)


def join_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measurement with its parish, canton, province, child, age band and level."""
    return build_denormalized_view(read_store(spark, data_dir))


def recalculate_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded age with the completed months between the birth date and the measurement date.

    Loads use the child's birth date as the measurement date, so the calculated age of those rows is 0.
    """
    store = read_store(spark, data_dir)
    return (
        with_child_attributes(store.read(MEDICIONES), store, "fecha_nacimiento")
        .selectExpr("_id AS medicion_id", "fecha", "fecha_nacimiento", "edad_meses")
        .withColumn(
            "edad_meses_calculada",
            completed_months_between(col("fecha_nacimiento"), col("fecha")),
        )
        .withColumn("diferencia", expr("edad_meses - edad_meses_calculada"))
    )
