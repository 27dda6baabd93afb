"""Read a folder into a DataFrame with one row per file, and write such rows back out as files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    expr,
    lit,
    regexp_extract,
    timestamp_millis,
)

from nutrilake.operators.reshape import union_all
from nutrilake.session import session_settings
from nutrilake.sources.filesystem import Location

# Derives the bigint id of a file from its path.
FileId = Callable[[Column], Column]

# Leaves room for the id prefix within the 255-byte file name limit.
MAX_FILENAME_LENGTH = 200
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# When each row holds a whole file, the default batch of thousands of rows would not fit in memory.
WHOLE_FILE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


def with_file_identity(scan: DataFrame, file_id: FileId) -> DataFrame:
    """Add the source file's path (``ruta``) and id (``archivo_id``) to each row of a file scan."""
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return scan.withColumns({"ruta": path, "archivo_id": file_id(path)})


def scan_files(
    spark: SparkSession, folder: str, pattern: str, file_id: FileId
) -> DataFrame:
    """Return one row per file whose name matches the glob ``pattern``, excluding dotfiles.

    ``content`` is read only when used. ``splittable`` indicates whether Spark's built-in sources list the file.
    """
    location = Location(spark, folder)
    _require_visible_names(location, pattern)
    scan = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    listed_files = (
        with_file_identity(scan, file_id)
        .filter("length > 0")
        .withColumn("splittable", lit(True))
    )
    return union_all(
        [listed_files, *_scan_unlisted_files(spark, location, pattern, file_id)]
    ).selectExpr(
        "archivo_id",
        "ruta",
        "modificationTime::timestamp_ntz AS recibido",
        "length",
        "splittable",
        "content",
    )


def _scan_unlisted_files(
    spark: SparkSession, folder: Location, pattern: str, file_id: FileId
) -> list[DataFrame]:
    """Scan any empty or underscore-prefixed files that Spark skips. Tasks read them directly through Arrow."""
    entries = [
        file
        for file in folder.unlisted_files()
        if fnmatchcase(file[0], pattern) and file[0][0] != "."
    ]
    if not entries:
        return []
    uri = str(folder)

    def read_contents(names, lengths):
        names_and_sizes = zip(names.to_pylist(), lengths.to_pylist())
        return pa.array(
            [
                open_folder(uri).open_input_file(name).read() if size else b""
                for name, size in names_and_sizes
            ]
        )

    files = spark.createDataFrame(
        entries, "name string, length long, millis long"
    ).selectExpr("*", "false splittable")
    path = concat(lit(f"{uri}/"), "name")
    columns = {
        "ruta": path,
        "archivo_id": file_id(path),
        "modificationTime": timestamp_millis("millis"),
    }
    return [
        files.withColumns(
            columns | {"content": arrow_udf(read_contents, "binary")("name", "length")}
        )
    ]


def _require_visible_names(folder: Location, pattern: str) -> None:
    """Raise if the JVM cannot see local files with non-ASCII names.

    This happens outside a UTF-8 locale, where Hadoop would silently skip them.
    """
    scheme, _, path = str(folder).partition(":")
    local_files = Path(path).glob(pattern) if scheme == "file" else []
    non_ascii_name = next(
        (file.name for file in local_files if not file.name.isascii()), None
    )
    if non_ascii_name and not (folder / non_ascii_name).exists():
        raise FileNotFoundError(
            f"Java cannot see {non_ascii_name} in {folder}; start Spark with LC_ALL=C.UTF-8"
        )


def open_folder(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop URI, for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(rest, fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    return fs.SubTreeFileSystem(path, file_system)


def write_file(folder: fs.FileSystem, name: str, content: bytes | pa.Buffer) -> None:
    """Write to a hidden temp file and rename it, so that a failed or duplicate task never exposes a partial file."""
    temp_name = f".{uuid.uuid4().hex}"
    with folder.open_output_stream(temp_name) as stream:
        stream.write(content)
    folder.move(temp_name, name)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row (``archivo_id``, ``ruta``, ``content``) as one file, byte for byte, from the executors.

    Files are named ``<id>-<name>``, with unsafe characters escaped to prevent path traversal
    and hidden file names. Task retries are idempotent.
    """
    target = Location(files.sparkSession, folder)
    target.create()
    uri = str(target)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        destination = open_folder(uri)
        for batch in batches:
            for file_id, name, content in zip(*batch.columns):
                safe_name = quote(name.as_py(), safe=" ")[-MAX_FILENAME_LENGTH:]
                write_file(destination, f"{file_id}-{safe_name}", content.as_buffer())
            yield batch.select(["archivo_id"])

    contents = files.filter("content IS NOT NULL").selectExpr(
        "archivo_id", "ruta", "binary(content) AS content"
    )
    with session_settings(files.sparkSession, WHOLE_FILE_SETTINGS):
        contents.mapInArrow(write_batches, "archivo_id bigint").write.format(
            "noop"
        ).mode("append").save()


def unpacked_id(path: Column) -> Column:
    """Extract the file id from a path written by ``unpack_files``."""
    return regexp_extract(path, r"/(-?\d+)-[^/]*\z", 1).cast("bigint")
