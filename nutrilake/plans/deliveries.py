"""Ingest CSV deliveries from mobile teams, which arrive as text in the ``entregas`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.plans.load import REPORT_COLUMNS, read_load_report, run_load
from nutrilake.plans.validation import log_rejections, with_header_status
from nutrilake.schemas import ENTREGAS, RAW_COLUMNS
from nutrilake.sources.csv_files import CSV_PATTERN, read_csv_folder
from nutrilake.sources.folders import unpack_files, unpacked_id
from nutrilake.sources.landing import Landing, matches_pattern, read_table
from nutrilake.sources.scratch import materialize, new_scratch_path, write_table
from nutrilake.sources.store import create_output_store


def land_deliveries(deliveries_df: DataFrame, landing_dir: str) -> Landing:
    """Unpack deliveries into a new ``landing_dir`` and read the CSV files with their original IDs and names.

    A failed transfer produces no file; it is listed with a null header and treated as unreadable.
    """
    files_df = deliveries_df.selectExpr(
        "entrega_id AS archivo_id", "nombre AS ruta", "contenido AS content"
    )
    unpack_files(files_df, landing_dir)
    landing = read_csv_folder(
        deliveries_df.sparkSession, landing_dir, file_id=unpacked_id
    )
    expected_files_df = files_df.filter(matches_pattern(col("ruta"), CSV_PATTERN)).drop(
        "content"
    )
    return Landing(
        expected_files_df.join(landing.files.drop("ruta"), "archivo_id", "left"),
        landing.rows,
    )


def ingest_batch_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV batches with varying headers into one table of the required columns, in file and row order.

    Files are unpacked to ``<output_dir>/files``. Those that fail header validation yield no rows; they are
    logged and listed in ``<output_dir>/rejected`` with their missing or duplicate column names.
    """
    output_dir = output_dir or new_scratch_path(spark, "deliveries")
    landing = land_deliveries(
        read_table(spark, data_dir, ENTREGAS), f"{output_dir}/files"
    )
    header_status_df = with_header_status(landing.files).selectExpr(
        "archivo_id AS entrega_id",
        "ruta",
        "header_status AS status",
        "header_detail AS detail",
    )
    log_rejections(
        write_table(
            header_status_df.filter("status IS NOT NULL"), f"{output_dir}/rejected"
        )
    )
    return landing.rows.selectExpr(
        "archivo_id AS entrega_id", "fila - 1 AS row_seq", *RAW_COLUMNS
    )


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load CSV deliveries into the store using the same rules as workbooks, and return a per-file report."""
    landing = land_deliveries(
        read_table(spark, data_dir, ENTREGAS), new_scratch_path(spark, "deliveries")
    )
    staged_landing = Landing(landing.files, materialize(landing.rows, "records"))
    snapshot = run_load(
        staged_landing, create_output_store(spark, store_dir, base=data_dir)
    )
    report_df = read_load_report(snapshot).select(*REPORT_COLUMNS, "detail")
    return report_df.withColumnsRenamed({"archivo_id": "entrega_id", "ruta": "nombre"})
