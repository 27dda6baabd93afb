"""The landing area: a catalogue of received files, and their rows as raw text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nutrilake.functions.parsing import parse_date
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import number_rows
from nutrilake.schemas import ARCHIVOS, ATENCIONES, Table
from nutrilake.sources.scratch import materialize

WORKBOOK_PATTERN = "*.xlsx"
# Maximum number of file ids to push down as an IN filter when scanning landed rows.
MAX_LISTED_IDS = 10_000

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


@dataclass(frozen=True)
class Landing:
    """The input to a load: ``files`` with the ``archivos`` schema and ``rows`` with the ``atenciones`` schema.

    Rows whose file is not in ``files`` are not loaded.
    """

    files: DataFrame
    rows: DataFrame


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema."""
    return (
        spark.read.schema(table.schema)
        .parquet(f"{folder}/{table.file_name}")
        .select(*table.columns)
    )


def as_landed_rows(cells: DataFrame) -> DataFrame:
    """Conform decoded text rows to the ``atenciones`` schema, parsing the visit date."""
    return cells.withColumn("atemed_fecha", parse_date(col("atemed_fecha"))).select(
        *ATENCIONES.columns
    )


def matches_pattern(path: Column, pattern: str) -> Column:
    """Return whether a path matches a case-sensitive glob pattern with the wildcards ``*`` and ``?``."""
    return path.like(pattern.translate(_GLOB_TO_LIKE))


def read_landing(
    spark: SparkSession, folder: str, pattern: str = WORKBOOK_PATTERN
) -> Landing:
    """Read the landing tables in ``folder``, restricted to files whose path matches ``pattern``."""
    files = read_table(spark, folder, ARCHIVOS).filter(
        matches_pattern(col("ruta"), pattern)
    )
    return Landing(files, read_table(spark, folder, ATENCIONES))


def write_landing(landing: Landing, folder: str) -> None:
    """Write decoded files as new landing tables in ``folder``, so that multiple jobs can read them cheaply.

    Rows are partitioned by file id, so jobs can prune the files they do not need.
    """
    landing.rows.write.parquet(
        f"{folder}/{ATENCIONES.file_name}", partitionBy="archivo_id"
    )
    landing.files.write.parquet(f"{folder}/{ARCHIVOS.file_name}")


def filter_rows_by_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return only the rows that belong to ``files``, using filters that allow partition pruning."""
    file_ids = [
        file.archivo_id for file in files.select("archivo_id").take(MAX_LISTED_IDS + 1)
    ]
    if len(file_ids) > MAX_LISTED_IDS:
        selected_files = materialize(files.select("archivo_id"), "files")
        in_range = col("archivo_id").between(
            *selected_files.agg(F.min("archivo_id"), F.max("archivo_id")).first()
        )
        # Dynamic partition pruning applies only if the other side of the join has a filter.
        return lookup_join(
            rows.filter(in_range),
            selected_files.filter(in_range),
            ["archivo_id"],
            "left_semi",
        )
    return rows.filter(f"archivo_id IN ({', '.join(map(str, file_ids)) or 'NULL'})")


def with_load_order(files: DataFrame) -> DataFrame:
    """Add ``batch_seq``, which numbers the files from 1 in path order."""
    return number_rows(files, ["ruta", "archivo_id"], "batch_seq")


def get_rows_with_load_order(landing: Landing) -> DataFrame:
    """Return the rows of all readable files, with ``batch_seq`` and ``fila`` defining the load order."""
    files = with_load_order(
        landing.files.selectExpr(
            "archivo_id", "ruta", "encabezado IS NOT NULL AS readable"
        )
    )
    return lookup_join(
        landing.rows, files.filter("readable").drop("readable"), ["archivo_id"], "inner"
    )
