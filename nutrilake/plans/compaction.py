"""Remove duplicate measurements left in a store by overlapping loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nutrilake.operators.reshape import summarise, with_key_hash
from nutrilake.schemas import MEASUREMENT_KEY, MEDICIONES
from nutrilake.sources.store import Store, create_output_store

# Measurements table as written by compaction. Other readers omit the extra column from their schema and ignore it.
COMPACTED = replace(MEDICIONES, fields=MEDICIONES.fields | {"copies": "bigint"})


def deduplicate_measurements(measurements_df: DataFrame) -> DataFrame:
    """Keep the lowest-ID row per key (the one loads update), with the key's row count in ``copies``.

    Rows with a null in any key column are never duplicates and pass through without a shuffle.
    """
    has_complete_key = " AND ".join(
        f"{column} IS NOT NULL" for column in MEASUREMENT_KEY
    )
    value_cols_sql = ", ".join(
        column for column in measurements_df.columns if column not in MEASUREMENT_KEY
    )
    deduped_df = summarise(
        with_key_hash(measurements_df.filter(has_complete_key), MEASUREMENT_KEY),
        ["_key_hash", *MEASUREMENT_KEY],
        kept=f"min_by(struct({value_cols_sql}), _id)",
        copies="count(*)",
    )
    null_key_df = measurements_df.filter(f"NOT ({has_complete_key})").selectExpr(
        "*", "1L AS copies"
    )
    return null_key_df.unionByName(
        deduped_df.select(*MEASUREMENT_KEY, "kept.*", "copies")
    )


def run_compaction(store: Store) -> DataFrame:
    """Publish the deduplicated measurements and return them with their ``copies`` counts."""
    draft = store.draft()
    deduped_df = deduplicate_measurements(draft.read(MEDICIONES, lineage=True))
    # Bump write_version on rows that had duplicates so that a later refresh can find the affected groups.
    write_version = expr(f"IF(copies > 1, {draft.version}, write_version)")
    draft.replace(COMPACTED, deduped_df.withColumn("write_version", write_version))
    return draft.publish().read(COMPACTED)


def compact_measurements(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the measurements in the store at ``data_dir`` and publish the result to ``store_dir``."""
    return run_compaction(
        create_output_store(spark, store_dir, base=data_dir)
    ).withColumnRenamed("_id", "medicion_id")
