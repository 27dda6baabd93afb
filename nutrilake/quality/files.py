"""File-level quality checks: header drift, column null profiles and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from nutrilake.functions.compare import checksum, row_digest
from nutrilake.functions.headers import name_array
from nutrilake.functions.text import strip
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import number_rows_by_key
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.operators.sizing import measured
from nutrilake.schemas import ARCHIVOS, ATENCIONES, RAW_COLUMNS, REQUIRED_HEADERS
from nutrilake.sources.landing import read_table
from nutrilake.sources.scratch import materialize


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, extra, duplicate and padded column names, so that senders can fix their exports."""
    files = read_table(spark, data_dir, ARCHIVOS).filter("encabezado IS NOT NULL")
    actual = files.selectExpr(
        "archivo_id", "explode(array_compact(encabezado)) AS entry"
    ).withColumn("column_name", strip(col("entry")))
    required = files.selectExpr("archivo_id", "true AS required").withColumn(
        "column_name", explode(name_array(REQUIRED_HEADERS))
    )
    column_issues = summarise(
        union_all([actual, required]),
        ["archivo_id", "column_name"],
        entries="count(entry)",
        issues="""array(IF(count(entry) = 0, 'missing', NULL),
                        IF(count(required) = 0, 'extra', NULL),
                        IF(count(entry) > 1, 'repeated', NULL),
                        IF(bool_or(entry != column_name), 'padded', NULL))""",
    )
    return column_issues.selectExpr(
        "archivo_id",
        "column_name",
        "explode(array_compact(issues)) AS issue",
        "entries",
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and distinct values per file and required column, and flag all-null columns."""
    rows = read_table(spark, data_dir, ATENCIONES)
    cells = rows.selectExpr(
        "archivo_id", f"posexplode(array({', '.join(RAW_COLUMNS)})) AS (place, cell)"
    )
    profile = summarise(
        summarise(cells, ["archivo_id", "place", "cell"], n="count(*)"),
        ["archivo_id", "place"],
        n_rows="sum(n)",
        non_null="sum(IF(cell IS NULL, 0, n))",
        distinct_values="count(cell)",
        all_null="count(cell) = 0",
    )
    return profile.selectExpr(
        "archivo_id",
        f"array{RAW_COLUMNS}[place] AS column_name",
        "* EXCEPT (archivo_id, place)",
    )


def _find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Find files that share an order-independent checksum with another file, using one cheap scan."""
    aggregated = rows.groupBy("archivo_id").agg(
        checksum(*RAW_COLUMNS).alias("checksum")
    )
    checksums = materialize(aggregated, "checksums")
    duplicates = checksums.groupBy("checksum").count().filter("count > 1").drop("count")
    return materialize(
        lookup_join(checksums, duplicates, duplicates.columns, "left_semi").select(
            "archivo_id"
        ),
        "candidates",
    )


def _compute_fingerprints(rows: DataFrame) -> DataFrame:
    """Compute a 240-bit fingerprint per file that depends on every value and on row order.

    Each row is hashed with its position and the hashes are summed, so one file can be
    processed in parallel by any number of tasks.
    """
    digests = rows.withColumn("cells", row_digest(*RAW_COLUMNS)).select(
        "archivo_id", "fila", "cells"
    )
    row_hashes = number_rows_by_key(
        materialize(digests, "digests"), ["archivo_id"], ["fila"], "position"
    ).selectExpr("archivo_id", "sha2(concat(cells, position), 256) AS hash")
    sums = [
        f"sum(conv(substr(hash, {start}, 15), 16, 10)::decimal(20, 0))"
        for start in (1, 16, 31, 46)
    ]
    return summarise(
        row_hashes,
        ["archivo_id"],
        n_rows="count(*)",
        fingerprint=f"concat_ws('-', {', '.join(sums)})",
    )


def duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose required columns match, row by row, those of a file earlier in path order."""
    rows = read_table(spark, data_dir, ATENCIONES)
    candidates = lookup_join(
        rows, _find_duplicate_candidates(rows), ["archivo_id"], "left_semi"
    )
    paths = read_table(spark, data_dir, ARCHIVOS).select("archivo_id", "ruta")
    files = materialize(
        _compute_fingerprints(candidates).join(paths, "archivo_id"), "fingerprints"
    )
    originals = summarise(
        files, ["fingerprint"], original="min(struct(ruta, archivo_id))"
    )
    return (
        lookup_join(files, measured(originals, "originals"), ["fingerprint"])
        .filter("ruta > original.ruta")
        .selectExpr(
            "archivo_id", "ruta", "original.archivo_id AS original_id", "n_rows"
        )
    )
