"""Upsert the landed visits into selected store tables and report the outcome of each row.

Every job starts from the store in ``data_dir`` and publishes the merged tables to ``store_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators.reshape import union_all
from nutrilake.operators.sizing import scaled_shuffle_partitions
from nutrilake.plans.cleaning import read_validated, stage_visits, drop_invalid_visits
from nutrilake.plans.load import file_report, log_totals
from nutrilake.plans.merging import (
    merge_visits,
    read_with_outcome,
    required_visit_columns,
)
from nutrilake.schemas import (
    CANTONES,
    CENTROS_SALUD,
    INTERVALOS,
    LOOKUP_TABLES,
    MEDICIONES,
    NINOS,
    NIVELES,
    PARROQUIAS,
    PROVINCIAS,
    Table,
)
from nutrilake.sources.scratch import scratch_scope
from nutrilake.sources.store import create_output_store


def upsert_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: Table
) -> list[DataFrame]:
    """Upsert and publish ``tables``, and return each published table with an ``outcome`` column."""
    draft = create_output_store(spark, store_dir, base=data_dir).draft()
    with scratch_scope(spark):
        rows, files = read_validated(spark, data_dir)
        lookups_only = set(tables) <= set(LOOKUP_TABLES)
        visits = (
            drop_invalid_visits(rows, files)
            if lookups_only
            else stage_visits(rows, files, required_visit_columns(tables))
        )
        with scaled_shuffle_partitions(rows):
            merge_visits(draft, visits, tables, files=files)
        if MEDICIONES in tables:
            log_totals(file_report(files, visits, draft))
    merged = draft.publish()
    return [
        read_with_outcome(merged, table, since=merged.version - 1) for table in tables
    ]


def with_stored_id(measurements: DataFrame) -> DataFrame:
    """Replace ``_id`` with ``stored_id``, the id before the merge, which is null for inserted rows."""
    value_columns = [column for column in measurements.columns if column != "_id"]
    return measurements.selectExpr(
        "IF(outcome = 'inserted', NULL, _id) AS stored_id", *value_columns
    )


def upsert_measurements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert measurements by child, diagnosis and date, keeping the last loaded visit for each key."""
    (measurements,) = upsert_tables(spark, data_dir, store_dir, MEDICIONES)
    return with_stored_id(measurements)


def upsert_children(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert children with the sex, birth date, age band and level from their last loaded visit."""
    (children,) = upsert_tables(spark, data_dir, store_dir, NINOS)
    return children.withColumnRenamed("_id", "nino_id")


def upsert_centres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert health centres, using each centre's first row in the last file that contains it."""
    (centres,) = upsert_tables(spark, data_dir, store_dir, CENTROS_SALUD)
    return centres.withColumnRenamed("_id", "centro_id")


def upsert_geography(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert provinces, cantons and parishes, taking the name and parent from the last row for each code."""
    provinces, cantons, parishes = upsert_tables(
        spark, data_dir, store_dir, PROVINCIAS, CANTONES, PARROQUIAS
    )
    dimensions = [
        provinces.selectExpr("'provincias' AS tabla", "*"),
        cantons.selectExpr("'cantones' AS tabla", "*", "provincia_id AS parent_id"),
        parishes.selectExpr("'parroquias' AS tabla", "*", "canton_id AS parent_id"),
    ]
    return union_all(dimensions).selectExpr(
        "tabla", "_id AS member_id", "nombre", "tipo", "parent_id", "outcome"
    )


def upsert_bands_and_levels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the age bands and levels found in the visits, keyed by their surrogate ids."""
    bands, levels = upsert_tables(spark, data_dir, store_dir, INTERVALOS, NIVELES)
    dimensions = [
        bands.selectExpr("'intervalos' AS tabla", "*", "nombre AS etiqueta"),
        levels.selectExpr("'niveles' AS tabla", "*", "descripcion AS etiqueta"),
    ]
    return union_all(dimensions).selectExpr(
        "tabla", "_id AS member_id", "etiqueta", "simbolo", "outcome"
    )
