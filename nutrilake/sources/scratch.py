"""Intermediate tables on the shared storage that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of executors, and tells the optimiser its true
size. Everything lives in a uniquely named folder that this module creates and later removes.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nutrilake.sources.filesystem import Location

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temp directory if it is unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="nutrilake-"))
    return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = Location(spark, f"{root}/nutrilake-{uuid.uuid4().hex}")
        folder.create_until_exit()
        _application_folders[cache_key] = str(folder)
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits."""
    folder = new_scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        Location(spark, folder).delete()


def write_table(rows: DataFrame, folder: str, **options: int | str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back."""
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, label: str = "table", **options: int | str
) -> DataFrame:
    """Write the rows to scratch storage and read them back, so that reusing them does not recompute them."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label), **options)


def get_source_folder(rows: DataFrame) -> str:
    """Return the common folder of the input files for use in messages, or an empty string if there are none."""
    return os.path.commonprefix(rows.inputFiles()).rpartition("/")[0]
