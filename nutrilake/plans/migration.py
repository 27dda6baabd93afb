"""Migrate the legacy loader's document collections into a store, so loading and grouping can continue from them.

The legacy schema names two fields differently and has timestamps for dates, some numeric ids, and ids ending in '.0'
because a spreadsheet parsed them as decimals. It has no level symbol and stores a missing tax number as 'nan'.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, substring

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.parsing import parse_code
from nutrilake.operators.reshape import summarise
from nutrilake.schemas import (
    CANTONES,
    CENTROS_SALUD,
    INTERVALOS,
    NINOS,
    NIVELES,
    PARROQUIAS,
    PROVINCIAS,
    STORE_TABLES,
    Table,
    to_ddl,
)
from nutrilake.sources.store import Snapshot, Store
from nutrilake.sources.tables import with_empty_lineage, nan_to_null

# Store field names mapped to their legacy names, where they differ.
LEGACY_FIELD_NAMES = {
    NINOS: {"fecha_nacimiento": "fecha_nac"},
    INTERVALOS: {"nombre": "descripcion"},
}
# Tables whose ids came from spreadsheet cells, and the foreign keys that reference them.
_CODED_TABLES = (NINOS, CENTROS_SALUD, PARROQUIAS, CANTONES, PROVINCIAS)
_FOREIGN_KEYS = ("nino_id", "centro_id", "parroquia_id", "canton_id", "provincia_id")


def run_migration(legacy_dir: str, store: Store) -> Snapshot:
    """Publish the collections in ``legacy_dir``, each a JSON Lines file or folder, as the first version of a store."""
    draft = store.draft()
    if draft.folders:
        raise FileExistsError(f"the store at {store.root} already has tables")

    def migrate_table(table: Table) -> None:
        draft.replace(
            table,
            with_empty_lineage(
                convert_legacy_rows(
                    _read_legacy_collection(store.spark, legacy_dir, table), table
                ),
                table,
            ),
        )

    run_concurrently(
        store.spark, [partial(migrate_table, table) for table in STORE_TABLES]
    )
    return draft.publish()


def _read_legacy_collection(
    spark: SparkSession, legacy_dir: str, table: Table
) -> DataFrame:
    """Read a collection with the store's column names and numeric ids as strings, failing on malformed records."""
    legacy_names = LEGACY_FIELD_NAMES.get(table, {})
    fields = {
        legacy_names.get(name, name): dtype.replace("date", "string")
        for name, dtype in table.fields.items()
    }
    return spark.read.json(
        f"{legacy_dir}/{table.name}", to_ddl(fields), mode="FAILFAST"
    ).toDF(*table.columns)


def convert_legacy_rows(legacy_df: DataFrame, table: Table) -> DataFrame:
    """Convert legacy rows to the store's format. If normalized ids collide, keep the row with the smallest legacy id."""
    conversions = {
        name: parse_code(col(name)) for name in _FOREIGN_KEYS if name in table.fields
    }
    conversions |= {
        name: col(name).cast("date")
        for name, dtype in table.fields.items()
        if dtype == "date"
    }
    if table is CENTROS_SALUD:
        conversions["ruc"] = expr("nullif(ruc, 'nan')")
    if table is NIVELES:
        conversions["simbolo"] = substring("descripcion", 1, 3)
    converted = nan_to_null(legacy_df, table.fields).withColumns(conversions)
    if table not in _CODED_TABLES:
        return converted
    keyed = converted.select(
        parse_code(col("_id")).alias("code"),
        "_id",
        struct(*table.columns[1:]).alias("cells"),
    )
    return summarise(keyed, ["code"], kept="min_by(cells, _id)").selectExpr(
        "code AS _id", "kept.*"
    )
