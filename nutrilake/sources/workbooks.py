"""Read a folder of XLSX workbooks into a landing area, preserving file and row order.

A sheet is a non-splittable compressed stream, so each workbook is read by a single task. The XLSX
format limits a sheet to 1,048,576 rows, and the task emits them in small batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from nutrilake.functions.text import WHITE_SPACE
from nutrilake.schemas import ARCHIVOS, RETAINED_COLUMNS
from nutrilake.session import session_settings
from nutrilake.sources.folders import FileId, scan_files
from nutrilake.sources.landing import WORKBOOK_PATTERN, Landing, as_landed_rows
from nutrilake.sources.scratch import materialize
from nutrilake.sources.xlsx import iter_sheet_rows

BATCH_ROWS = 5000

# Decoding XLSX takes seconds per megabyte, so use much smaller input partitions than for a Parquet scan.
SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "16k",
}

_DECODED_SCHEMA = (
    "archivo_id bigint, fila bigint, cells array<string>, read_error string"
)
# Exceptions raised by truncated or encrypted archives and by malformed content, respectively.
_ARCHIVE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ParseError, LookupError, ValueError, AttributeError, TypeError)


def read_workbook_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = WORKBOOK_PATTERN,
    file_id: FileId = xxhash64,
) -> Landing:
    """Read the workbooks in ``folder``, returning their headers and the rows of their first sheets as strings.

    The first non-empty row is the header. Columns are matched by header name, and missing columns are
    null. A workbook that cannot be read completely gets a null header, which makes the load reject it,
    and the error message is recorded in ``read_error``.
    """
    files_df = scan_files(spark, folder, pattern, file_id)
    decoded_df = files_df.select("archivo_id", "content").mapInArrow(
        _decode_batches, _DECODED_SCHEMA
    )
    cell_exprs = [
        f"IF(fila IS NULL, NULL, cells[{index}]) AS {name}"
        for index, name in enumerate(RETAINED_COLUMNS)
    ]
    sheets_df = decoded_df.selectExpr(
        "archivo_id",
        "fila",
        "IF(fila IS NULL, cells, NULL) encabezado",
        "read_error",
        *cell_exprs,
    )
    with session_settings(spark, SCAN_SETTINGS):
        sheets_df = materialize(sheets_df, "sheets")
    files_df = files_df.join(sheets_df.filter("fila IS NULL"), "archivo_id", "left")
    return Landing(
        files_df.select(*ARCHIVOS.columns, "read_error"),
        as_landed_rows(sheets_df.filter("fila IS NOT NULL")),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(*batch.columns):
            try:
                with ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    yield from _decode_workbook(file_id.as_py(), archive)
            except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
                yield _build_record_batch(
                    file_id.as_py(), [None], [None], f"{type(error).__name__}: {error}"
                )


def _decode_workbook(file_id: int, archive: ZipFile) -> Iterator[pa.RecordBatch]:
    """Yield batches of the retained columns, then the header (null row number) to mark a complete read."""
    rows = iter_sheet_rows(archive)
    header_cells = next((cells for _, cells in rows if cells), {})
    header = [
        header_cells.get(column) for column in range(max(header_cells, default=-1) + 1)
    ]
    index_by_name = {
        name.strip(WHITE_SPACE): column
        for column, name in reversed(header_cells.items())
    }
    indexes = [index_by_name.get(name.upper()) for name in RETAINED_COLUMNS]
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield _build_record_batch(
            file_id,
            [row_num for row_num, _ in chunk],
            [list(map(cells.get, indexes)) for _, cells in chunk],
        )
    yield _build_record_batch(file_id, [None], [header])


def _build_record_batch(
    file_id: int, row_nums: list[int | None], cells: list, error: str | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "archivo_id": pa.array([file_id] * len(row_nums), pa.int64()),
            "fila": pa.array(row_nums, pa.int64()),
            "cells": pa.array(cells, pa.list_(pa.string())),
            "read_error": pa.array([error] * len(row_nums), pa.string()),
        }
    )
