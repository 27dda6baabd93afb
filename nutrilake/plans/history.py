"""Change feed and status history for the values that a load overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from nutrilake.functions.classify import surrogate_id
from nutrilake.functions.compare import null_safe_equals
from nutrilake.operators.runs import collapse_runs
from nutrilake.plans.cleaning import (
    exclude_quarantined,
    read_validated,
    stage_visits,
    impute_missing_measures,
)
from nutrilake.plans.merging import compute_upserts, required_visit_columns
from nutrilake.schemas import MEASURES, MEDICIONES, NINOS, Table, typed_fields
from nutrilake.sources.scratch import scratch_scope
from nutrilake.sources.store import create_output_store, read_store

OVERWRITTEN_FIELDS = ("parroquia_id", "centro_id", *MEASURES)
STATUS_COLUMNS = ("idintervalo", "idnivel")

HISTORIAL = Table(
    "ninos_historial",
    {"nino_id": "string", "version_no": "bigint"}
    | typed_fields("string", *STATUS_COLUMNS)
    | typed_fields("bigint", "states", "from_batch_seq", "to_batch_seq"),
    key=("nino_id", "version_no"),
)


def measurement_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored measurements whose values a load would change, with old and new values.

    No-op updates are excluded here, although a load includes them in its update count.
    """
    store = read_store(spark, data_dir)
    stored = store.read(MEDICIONES, lineage=True)
    visits = stage_visits(
        *read_validated(spark, data_dir), required_visit_columns([MEDICIONES])
    )
    incoming = compute_upserts(
        MEDICIONES,
        exclude_quarantined(impute_missing_measures(visits)),
        store,
        store.version + 1,
    )
    old, new = (
        df.selectExpr(
            "_id AS stored_id",
            *[f"{field} AS {side}_{field}" for field in OVERWRITTEN_FIELDS],
        )
        for side, df in (("old", stored), ("new", incoming))
    )
    changed_fields = [
        when(
            ~null_safe_equals(
                col(f"old_{field}"), col(f"new_{field}"), MEDICIONES.fields[field]
            ),
            field,
        )
        for field in OVERWRITTEN_FIELDS
    ]
    value_columns = [
        f"{side}_{field}" for field in OVERWRITTEN_FIELDS for side in ("old", "new")
    ]
    joined = old.join(new, "stored_id").withColumn(
        "changed_fields", concat_ws(",", *changed_fields)
    )
    return joined.filter("changed_fields != ''").select(
        "stored_id", "changed_fields", *value_columns
    )


def build_status_history(children: DataFrame, visits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a child's age band and level were unchanged.

    The stored state is treated as batch 0. Reverting to earlier values starts a new version.
    """
    stored = children.selectExpr(
        "_id AS nino_id", *STATUS_COLUMNS, "0L AS batch_seq", "0L AS fila"
    )
    incoming = exclude_quarantined(visits).withColumns(
        {
            "idintervalo": surrogate_id(col("intervalo_edad")),
            "idnivel": surrogate_id(col("nivel")),
        }
    )
    states = stored.unionByName(incoming.select(*stored.columns))
    renames = {
        "run": "version_no",
        "n_rows": "states",
        "start": "from_batch_seq",
        "next_start": "to_batch_seq",
    }
    return collapse_runs(
        states, "nino_id", ["batch_seq", "fila"], STATUS_COLUMNS
    ).withColumnsRenamed(renames)


def child_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full history of each child's level and age band, which a load would overwrite."""
    draft = create_output_store(spark, output_dir).draft()
    with scratch_scope(spark):
        required_columns = [
            "archivo_id",
            "batch_seq",
            "fila",
            "nino_id",
            "intervalo_edad",
            "nivel",
            "quarantine",
        ]
        visits = stage_visits(*read_validated(spark, data_dir), required_columns)
        draft.replace(
            HISTORIAL,
            build_status_history(read_store(spark, data_dir).read(NINOS), visits),
        )
    return draft.publish().read(HISTORIAL)
