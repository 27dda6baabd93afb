"""Referential integrity and consistency checks across the store's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.functions.classify import surrogate_id
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.plans.snowflake import read_child_attributes, with_measurement_age_band
from nutrilake.schemas import (
    CANTONES,
    CENTROS_SALUD,
    INTERVALOS,
    MEDICIONES,
    NINOS,
    NIVELES,
    PARROQUIAS,
    PROVINCIAS,
)
from nutrilake.sources.store import read_store

# Every foreign key in the store, as (referencing table, column, referenced table).
FOREIGN_KEYS = (
    (MEDICIONES, "nino_id", NINOS),
    (MEDICIONES, "centro_id", CENTROS_SALUD),
    (MEDICIONES, "parroquia_id", PARROQUIAS),
    (CENTROS_SALUD, "parroquia_id", PARROQUIAS),
    (PARROQUIAS, "canton_id", CANTONES),
    (CANTONES, "provincia_id", PROVINCIAS),
    (NINOS, "idintervalo", INTERVALOS),
    (NINOS, "idnivel", NIVELES),
)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphaned keys and unreferenced target rows for each foreign key.

    Both sides of every relationship are unioned into one pre-aggregated shuffle, which avoids joins on skewed keys.
    """
    store = read_store(spark, data_dir)
    fk_names = [f"'{table.name}.{column}'" for table, column, _ in FOREIGN_KEYS]
    # An uncounted placeholder row keeps each foreign key in the result when both of its tables are empty.
    key_dfs = [
        spark.range(1).selectExpr(f"explode(array({', '.join(fk_names)})) AS link")
    ]
    for fk_name, (table, column, target) in zip(fk_names, FOREIGN_KEYS):
        key_dfs.append(
            store.read(table).selectExpr(
                f"{fk_name} AS link", f"{column} AS code", "true AS points"
            )
        )
        key_dfs.append(
            store.read(target).selectExpr(
                f"{fk_name} AS link", "_id AS code", "true AS is_member"
            )
        )
    key_counts = summarise(
        union_all(key_dfs),
        ["link", "code"],
        uses="count(points)",
        known="count(is_member) > 0",
    )
    return summarise(
        key_counts,
        ["link"],
        n_rows="sum(uses)",
        null_rows="sum(IF(code IS NULL, uses, 0))",
        orphan_rows="sum(IF(code IS NOT NULL AND NOT known, uses, 0))",
        orphan_codes="count_if(code IS NOT NULL AND NOT known)",
        unused_targets="count_if(known AND uses = 0)",
    )


def band_mismatch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each child's stored age band against the age band at each measurement."""
    store = read_store(spark, data_dir)
    per_child = summarise(
        with_measurement_age_band(store.read(MEDICIONES)),
        ["nino_id", "intervalo_edad_grupo"],
        n="count(*)",
        ageless="count_if(edad_meses IS NULL)",
    )
    matrix = summarise(
        per_child.join(read_child_attributes(store, "idintervalo"), "nino_id", "left"),
        ["idintervalo", "intervalo_edad_grupo"],
        n_mediciones="sum(n)",
        children="count(nino_id)",
        without_age="sum(ageless)",
    )
    return matrix.withColumn(
        "agrees", col("idintervalo") == surrogate_id(col("intervalo_edad_grupo"))
    )
