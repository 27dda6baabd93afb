"""Clean rows from accepted files and track the reason for every rejected row.

Step order affects the result. Deduplication runs on raw values, so a child's last row is kept
even if it is incomplete. Age bands are assigned before imputation, so imputed ages have no band.
Medians are computed per file over the rows that remain after filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from nutrilake.functions.classify import UNSPECIFIED_LEVEL, first_matching_label
from nutrilake.operators.dedupe import keep_last, keep_last_by_bitmap, mark_last
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.medians import exact_medians, fill_with_medians
from nutrilake.operators.reshape import (
    prevent_inlining,
    unpivot_measures,
    summarise,
    with_key_hash,
)
from nutrilake.operators.sizing import (
    is_small,
    scaled_shuffle_partitions,
    limit_task_input_size,
)
from nutrilake.plans.validation import ACCEPTED_CONDITION, validate
from nutrilake.plans.visits import parse_visits, with_clean_names
from nutrilake.schemas import (
    ATENCIONES,
    CLEAN_VISIT_FIELDS,
    COMPRESSION_OPTIONS,
    MEASURES,
)
from nutrilake.sources.landing import read_landing, read_table
from nutrilake.sources.scratch import materialize, new_scratch_path, write_table

# Rows in the same file with equal raw values in these columns are duplicates; the last one is kept.
DEDUP_KEY = ("archivo_id", "pcte_ide", "pcte_fec_nac")

# Rules for dropping a row, in evaluation order.
DROP_RULES = {
    "null_key": "nino_id IS NULL OR fecha_nacimiento IS NULL",
    "null_measure": "peso IS NULL OR talla IS NULL",
    "unspecified_level": f"nivel = '{UNSPECIFIED_LEVEL}'",
}
# Rules for quarantining a row that passes cleaning but cannot be loaded.
QUARANTINE_RULES = {
    "null_age_band": "intervalo_edad IS NULL",
    "null_centre": "centro_id IS NULL",
    "null_parish": "parroquia_id IS NULL",
}
IS_QUARANTINED = f"reason IN {tuple(QUARANTINE_RULES)}"

# Weight and height need no imputation because rows missing either are dropped.
IMPUTED_MEASURES = ("edad_meses", "imc_z")
# Maximum relative rank error for approximate medians.
MEDIAN_RANK_ERROR = 0.001


def with_rejection_reason(raw_df: DataFrame, **priority_rules: str) -> DataFrame:
    """Parse raw rows and add ``reason``: the first matching rejection rule, or null if none matches."""
    rules = {
        reason: expr(rule)
        for reason, rule in (priority_rules | DROP_RULES | QUARANTINE_RULES).items()
    }
    return parse_visits(raw_df).withColumn(
        "reason", prevent_inlining(first_matching_label(rules))
    )


def deduplicate_and_validate(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Deduplicate and parse rows from accepted files, adding a rejection ``reason`` where one applies."""
    accepted_files_df = files_df.filter(ACCEPTED_CONDITION).select(
        "archivo_id", "ruta", "batch_seq"
    )
    accepted_rows_df = lookup_join(raw_df, accepted_files_df, ["archivo_id"], "inner")
    if is_small(raw_df):
        return with_rejection_reason(keep_last(accepted_rows_df, DEDUP_KEY, ["fila"]))
    return with_rejection_reason(
        keep_last_by_bitmap(accepted_rows_df, DEDUP_KEY, "archivo_id", "fila")
    )


def drop_invalid_visits(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return visits that match no drop rule, before imputation. Rows with a null ``quarantine`` are loadable."""
    retained_df = deduplicate_and_validate(raw_df, files_df).filter(
        f"reason IS NULL OR {IS_QUARANTINED}"
    )
    return retained_df.withColumnRenamed("reason", "quarantine").select(
        *CLEAN_VISIT_FIELDS, "ruta"
    )


def stage_visits(
    raw_df: DataFrame, files_df: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Materialize the retained visits so that repeated reads are cheap.

    Imputation and name normalization are not applied yet. Pass ``columns`` to compute only the required columns.
    """
    with scaled_shuffle_partitions(raw_df), limit_task_input_size(raw_df.sparkSession):
        return materialize(
            drop_invalid_visits(raw_df, files_df).select(*columns),
            "visits",
            **COMPRESSION_OPTIONS,
        )


def impute_missing_measures(staged_df: DataFrame) -> DataFrame:
    """Impute missing ages and z-scores with per-file medians. The medians include quarantined visits."""
    return fill_with_medians(staged_df, ["archivo_id"], IMPUTED_MEASURES)


def clean(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Run the full cleaning pipeline on the raw rows of validated files."""
    return with_clean_names(
        impute_missing_measures(stage_visits(raw_df, files_df))
    ).select(*CLEAN_VISIT_FIELDS)


def exclude_quarantined(visits_df: DataFrame) -> DataFrame:
    """Filter out quarantined visits."""
    return visits_df.filter("quarantine IS NULL")


def read_validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows and per-file validation results for the landing tables in ``data_dir``."""
    landing = read_landing(spark, data_dir)
    return landing.rows, validate(landing)


def clean_visits(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Clean every accepted workbook: deduplicate, parse, classify, filter and impute with per-file medians.

    Validation results for all files, accepted or not, are written to ``report_dir``.
    """
    landing = read_landing(spark, data_dir)
    return clean(
        landing.rows,
        validate(landing, report_dir or new_scratch_path(spark, "verdicts")),
    )


def dedupe_visits_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row per file, child and birth date, with the original row count in ``copies``."""
    deduped_df = summarise(
        with_key_hash(read_table(spark, data_dir, ATENCIONES), DEDUP_KEY),
        ["_key_hash", *DEDUP_KEY],
        fila="max(fila)",
        cells="max_by(struct(pcte_peso, pcte_talla, atemed_cie10), fila)",
        copies="count(*)",
    )
    return deduped_df.select(
        "archivo_id", "fila", "pcte_ide", "pcte_fec_nac", "cells.*", "copies"
    )


def audit_raw_rows(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse every raw row, preserving its original values in ``raw`` and adding its rejection ``reason``, if any."""
    flagged_df = mark_last(raw_df, DEDUP_KEY, "archivo_id", "fila")
    with_status_df = lookup_join(
        flagged_df,
        files_df.select("archivo_id", "status"),
        ["archivo_id"],
        typical=raw_df,
    )
    audit_df = with_status_df.withColumn("raw", struct(*raw_df.columns))
    return with_rejection_reason(
        audit_df,
        file_skipped="status IS NULL",
        file_rejected=f"NOT {ACCEPTED_CONDITION}",
        duplicate="NOT is_last",
    )


def rejected_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every rejected row with its raw values and rejection reason."""
    rejected_df = (
        audit_raw_rows(*read_validated(spark, data_dir))
        .filter("reason IS NOT NULL")
        .select("raw.*", "reason")
    )
    written_df = write_table(
        rejected_df, output_dir or new_scratch_path(spark, "rejected")
    )
    return written_df.select("archivo_id", "fila", "pcte_ide", "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per accepted file: rows read, rows removed at each cleaning step, and loadable rows."""
    raw_df, files_df = read_validated(spark, data_dir)
    count_exprs = {
        "null_keys": "count_if(reason = 'null_key')",
        "null_measures": "count_if(reason = 'null_measure')",
        "unspecified": "count_if(reason = 'unspecified_level')",
        "quarantined": f"count_if({IS_QUARANTINED})",
        "loadable": "count_if(reason IS NULL)",
    }
    counts_df = summarise(
        deduplicate_and_validate(raw_df, files_df),
        ["archivo_id"],
        kept="count(*)",
        **count_exprs,
    )
    return counts_df.join(files_df, "archivo_id").selectExpr(
        "archivo_id",
        "rows_read",
        "rows_read - kept AS duplicates",
        *count_exprs,
        "loadable / rows_read AS loadable_share",
    )


def batch_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact imputation median and the non-null and null counts for each file and measure."""
    visits_df = stage_visits(
        *read_validated(spark, data_dir), ["archivo_id", *MEASURES]
    )
    non_null_count_exprs = {
        f"{measure}_present": f"count({measure})" for measure in MEASURES
    }
    null_count_exprs = {
        f"{measure}_missing": f"count_if({measure} IS NULL)" for measure in MEASURES
    }
    medians_df = exact_medians(
        visits_df, ["archivo_id"], MEASURES, **non_null_count_exprs, **null_count_exprs
    )
    return unpivot_measures(
        medians_df,
        ["archivo_id"],
        MEASURES,
        n_values="present",
        n_missing="missing",
        median_value="median",
    )


def approx_batch_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each file's imputation medians in a single pass with bounded memory."""
    accuracy = round(1 / MEDIAN_RANK_ERROR)
    count_exprs = {f"{measure}_present": f"count({measure})" for measure in MEASURES}
    median_exprs = {
        f"{measure}_median": f"percentile_approx({measure}, 0.5, {accuracy})"
        for measure in MEASURES
    }
    estimates_df = summarise(
        drop_invalid_visits(*read_validated(spark, data_dir)),
        ["archivo_id"],
        **count_exprs,
        **median_exprs,
    )
    return unpivot_measures(
        estimates_df,
        ["archivo_id"],
        MEASURES,
        n_values="present",
        median_estimate="median",
    )
