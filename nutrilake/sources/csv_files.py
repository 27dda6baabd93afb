"""Read a folder of RFC 4180 CSV files with differing headers, preserving file and row order.

Spark's CSV reader applies one header to all files in a folder and rewrites line breaks inside
quotes. This module instead parses records and cells with built-in expressions and maps each record to
the header of its own file. A file with malformed quoting is reported as unreadable and yields no rows.

A single parser handles chunks of text aligned to record boundaries. A small file is one
chunk. A large file is split into many, so that tasks can parse it in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from nutrilake.functions.headers import (
    header_names,
    missing_names,
    name_array,
    duplicate_names,
)
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import prevent_inlining, summarise, union_all
from nutrilake.schemas import ARCHIVOS, RETAINED_COLUMNS
from nutrilake.sources.folders import FileId, scan_files, with_file_identity
from nutrilake.sources.landing import Landing, as_landed_rows
from nutrilake.sources.scratch import materialize

CSV_PATTERN = "*.csv"
# Files up to this size are parsed as a single chunk, which avoids a shuffle.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
# Quotes may only enclose whole cells.
_VALID_QUOTING_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED_CELL_PATTERN}(?=,|\r?\n))*+\z'
)
# A non-empty record without its line ending.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_CELL_AND_COMMA_PATTERN = rf"({_QUOTED_CELL_PATTERN}|[^,]*+),"
_STRIP_BOM_SQL = (
    "string(IF(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content))"
)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_PATTERN,
    file_id: FileId = xxhash64,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Landing:
    """Parse the UTF-8 CSV files in ``folder`` into their headers and rows. Each file is read once.

    ``fila`` is the record number, starting at 1 for the header. Empty and missing cells are null. End of file
    is treated as a line feed. A file with missing or duplicate header names yields no rows.
    """
    files = scan_files(spark, folder, pattern, file_id)
    is_large = expr(f"splittable AND length > {whole_file_bytes}")
    chunks = files.filter(~is_large).selectExpr(
        "archivo_id", "1L AS fila", f"{_STRIP_BOM_SQL} AS text"
    )
    if not files.filter(is_large).isEmpty():
        lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern)
        lines = lines.filter(f"_metadata.file_size > {whole_file_bytes}")
        chunks = chunks.unionByName(
            _merge_multiline_records(with_file_identity(lines, file_id))
        )

    records = materialize(_split_records(chunks), "records")
    headers = records.filter("fila = 1").select(
        "archivo_id", _split_cells(col("record")).alias("encabezado")
    )
    headers = materialize(headers, "headers")
    data_records = lookup_join(
        records.filter("fila > 1"),
        _resolve_column_indexes(headers),
        ["archivo_id"],
        "inner",
    )
    return Landing(
        files.join(headers, "archivo_id", "left").select(*ARCHIVOS.columns),
        _map_cells_to_columns(data_records),
    )


def _split_records(chunks: DataFrame) -> DataFrame:
    """Split each chunk with valid quoting into records, numbered from the chunk's ``fila``."""
    terminated_chunks = chunks.withColumn("text", concat("text", lit("\n")))
    records = when(
        col("text").rlike(_VALID_QUOTING_PATTERN),
        regexp_extract_all("text", lit(_RECORD_PATTERN), 0),
    )
    exploded = terminated_chunks.select(
        "archivo_id", "fila", posexplode(records).alias("position", "record")
    )
    return exploded.selectExpr("archivo_id", "fila + position AS fila", "record")


def _split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA_PATTERN))
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def _resolve_column_indexes(headers: DataFrame) -> DataFrame:
    """Return the files that have a valid header, with the index of each retained column in ``places``."""
    names = col("names")
    retained_names = name_array([name.upper() for name in RETAINED_COLUMNS])
    is_valid = size(concat(duplicate_names(names), missing_names(names))) == 0
    indexes = transform(
        retained_names, lambda name: array_position(names, name).cast("int") - 1
    )
    parsed_headers = headers.withColumn("names", header_names(col("encabezado")))
    return parsed_headers.select(
        "archivo_id", prevent_inlining(when(is_valid, indexes)).alias("places")
    ).dropna()


def _map_cells_to_columns(records: DataFrame) -> DataFrame:
    parsed = records.withColumn("cells", prevent_inlining(_split_cells(col("record"))))
    selected = parsed.withColumn(
        "picked", expr("transform(places, place -> nullif(get(cells, place), ''))")
    )
    return as_landed_rows(
        selected.selectExpr(
            "*",
            *[
                f"picked[{index}] AS {name}"
                for index, name in enumerate(RETAINED_COLUMNS)
            ],
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one chunk per record, dropping files with malformed quoting.

    A line continues a record if an odd number of quotes precede it.
    """
    lines = lines.selectExpr(
        "archivo_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS text",
        "regexp_count(value, '\"') AS quotes",
    )
    lines = _with_running_total(
        materialize(lines, "lines"), "quotes", "quotes_so_far"
    ).selectExpr(
        "*",
        "(quotes_so_far - quotes) % 2 = 1 AS continues",
        "quotes_so_far % 2 = 1 AS unfinished",
    )
    lines = _with_running_total(
        lines.filter(r"continues OR text NOT IN ('', '\r')"),
        "int(NOT continues)",
        "fila",
    )

    balanced_line = expr(
        r"""concat(IF(continues, '"', ''), text, IF(unfinished, '"', ''), '\n')"""
    )
    checked_lines = lines.withColumn(
        "well_quoted", balanced_line.rlike(_VALID_QUOTING_PATTERN)
    )
    file_validity = summarise(
        checked_lines,
        ["archivo_id"],
        sound="bool_and(well_quoted) AND sum(quotes) % 2 = 0",
    )
    lines = lookup_join(
        lines,
        materialize(file_validity.filter("sound"), "sound-files"),
        ["archivo_id"],
        "left_semi",
    )

    multiline_records = summarise(
        lines.filter("continues OR unfinished"),
        ["archivo_id", "fila"],
        text=r"array_join(sort_array(collect_list(struct(block, serial, text))).text, '\n')",
    )
    return union_all(
        [lines.filter("NOT (continues OR unfinished)"), multiline_records]
    ).select("archivo_id", "fila", "text")


def _with_running_total(
    lines: DataFrame, value_expr: str, output_column: str
) -> DataFrame:
    """Add a per-file running total of ``value_expr``: the running sum within the block plus all preceding blocks."""
    block_offsets = summarise(
        lines, ["archivo_id", "block"], total=f"sum({value_expr})"
    ).selectExpr(
        "archivo_id",
        "block",
        "sum(total) OVER (PARTITION BY archivo_id ORDER BY block) - total AS earlier",
    )
    total_expr = f"earlier + sum({value_expr}) OVER (PARTITION BY archivo_id, block ORDER BY serial) AS {output_column}"
    return materialize(
        lines.join(block_offsets, ["archivo_id", "block"]).selectExpr(
            *lines.columns, total_expr
        ),
        "lines",
    )
