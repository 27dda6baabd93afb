"""Validate landed files, accepting or rejecting each as a whole before any of its rows are loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from nutrilake.functions.classify import first_matching_label
from nutrilake.functions.headers import header_names, missing_names, duplicate_names
from nutrilake.functions.parsing import has_fraction, parse_number
from nutrilake.operators.reshape import summarise
from nutrilake.schemas import RAW_COLUMNS
from nutrilake.sources.landing import Landing, with_load_order, read_landing
from nutrilake.sources.scratch import get_source_folder, write_table

log = logging.getLogger(__name__)

ACCEPTED_CONDITION = "status = 'ok'"
# A centre may have no tax number, so this is the only required column that may be entirely null.
BLANK_ALLOWED_COLUMN = "ent_ruc"
# Maximum number of rejected files to log individually; the report table has the full list.
MAX_LOGGED_FILES = 20


def validate(landing: Landing, report_dir: str | None = None) -> DataFrame:
    """Return one row per file with its load order, row count and validation status.

    Files load in path order. ``status`` is 'ok' or the first failed check, and ``detail`` lists
    the offending columns. The report is written to a new ``report_dir`` if given, otherwise to
    scratch space, and rejections are logged with its location.
    """
    files = with_header_status(landing.files).join(
        _profile_content(landing.rows), "archivo_id", "left"
    )
    content_status = first_matching_label(
        {
            "empty": expr("rows_read IS NULL"),
            "non_integral": col("fractional_centre"),
            "all_null_column": expr("blank_columns != ''"),
        },
        otherwise="ok",
    )
    results = files.withColumn(
        "status", coalesce("header_status", content_status)
    ).selectExpr(
        "archivo_id",
        "ruta",
        "coalesce(rows_read, 0) AS rows_read",
        "status",
        """CASE status WHEN 'non_integral' THEN 'ENT_ID'
                       WHEN 'all_null_column' THEN blank_columns
                       ELSE header_detail END AS detail""",
    )
    numbered = with_load_order(results).select(
        "archivo_id", "ruta", "batch_seq", "rows_read", "status", "detail"
    )
    report = write_table(numbered, report_dir) if report_dir else numbered
    log_rejections(report)
    return report


def with_header_status(files: DataFrame) -> DataFrame:
    """Add ``header_status`` and ``header_detail``, both null for a valid header.

    If the reader explains a missing header in an optional ``read_error`` column, that message is used as the detail.
    """
    names = col("names")
    header_checks = files.withColumn(
        "names", header_names(col("encabezado"))
    ).withColumns({"repeated": duplicate_names(names), "missing": missing_names(names)})
    status = first_matching_label(
        {
            "unreadable": expr("encabezado IS NULL"),
            "duplicate_column": expr("size(repeated) > 0"),
            "missing_column": expr("size(missing) > 0"),
        }
    )
    detail_sql = "array_join(CASE WHEN size(repeated) > 0 THEN repeated WHEN size(missing) > 0 THEN missing END, ',')"
    if "read_error" in files.columns:
        detail_sql = f"coalesce(read_error, {detail_sql})"
    results = header_checks.withColumns(
        {"header_status": status, "header_detail": expr(detail_sql)}
    )
    return results.drop("names", "repeated", "missing")


def _profile_content(rows: DataFrame) -> DataFrame:
    """Return each file's row count, a flag for non-integer centre ids, and its all-null columns."""
    centre_id = col("ent_id")
    null_checks = [
        f"IF(count({name}) = 0, '{name.upper()}', NULL)"
        for name in RAW_COLUMNS
        if name != BLANK_ALLOWED_COLUMN
    ]
    return summarise(
        rows.withColumn("ent_id", parse_number(centre_id)).withColumn(
            "fractional", has_fraction(centre_id)
        ),
        ["archivo_id"],
        rows_read="count(*)",
        fractional_centre="bool_or(fractional)",
        blank_columns=f"array_join(sort_array(array({', '.join(null_checks)})), ',')",
    )


def log_rejections(files: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_FILES`` rejections from a validation report on disk, then the report's location."""
    rejected = (
        files.filter(f"NOT {ACCEPTED_CONDITION}")
        .orderBy("ruta")
        .take(MAX_LOGGED_FILES + 1)
    )
    for file in rejected[:MAX_LOGGED_FILES]:
        log.warning(
            "rejected %s: %s",
            file.ruta,
            f"{file.status} ({file.detail})" if file.detail else file.status,
        )
    if rejected:
        truncation_note = (
            f"the log is cut after {MAX_LOGGED_FILES} rejections; "
            if len(rejected) > MAX_LOGGED_FILES
            else ""
        )
        log.warning(
            "%severy rejected file is listed in %s",
            truncation_note,
            get_source_folder(files),
        )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a load order to the landed workbooks and validate the header and columns of each."""
    return validate(read_landing(spark, data_dir))
