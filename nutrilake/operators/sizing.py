"""Size checks that guard broadcasts and small-table optimizations."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from nutrilake.session import get_unset_settings, session_settings
from nutrilake.sources.scratch import materialize

SMALL_TABLE_SETTING = "spark.nutrilake.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 10 * 1024 * 1024
# Up to this fraction of the small-table threshold, reading the files is faster than launching another stage.
TINY_TABLE_FRACTION = 0.02
# Target input size per task. Rows take 10-20x their on-disk size in a sort or hash table.
TASK_BYTES = 16 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 16_384
UNKNOWN_BYTES = 2**62


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total source file size without running a job. A source of unknown size yields a very large value."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def _small_table_bytes(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within the small-table threshold, without running a job.

    Both the total source file size and Spark's output size estimate must fit. The check is conservative:
    it ignores reductions from filters, aggregations and column pruning, and assumes the worst case for joins.
    """
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return max(scanned_bytes(rows), estimated_bytes) <= _small_table_bytes(rows)


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the source files are tiny, so that grouping or sorting avoids a shuffle."""
    return (
        rows.coalesce(1)
        if scanned_bytes(rows) <= _small_table_bytes(rows) * TINY_TABLE_FRACTION
        else rows
    )


def measured(rows: DataFrame, label: str = "measured") -> DataFrame:
    """Materialize the DataFrame unless it is already known to be small, so that ``is_small`` is accurate."""
    return rows if is_small(rows) else materialize(rows, label)


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count with the input size to keep task sizes stable."""
    spark = rows.sparkSession
    input_bytes = scanned_bytes(rows)
    num_partitions = (
        min(input_bytes // TASK_BYTES, MAX_SHUFFLE_PARTITIONS)
        if input_bytes < UNKNOWN_BYTES
        else 0
    )
    has_enough_partitions = num_partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = (
        {}
        if has_enough_partitions
        else {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        }
    )
    return session_settings(spark, get_unset_settings(spark, settings))


def limit_task_input_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit task input to about ``TASK_BYTES``, for steps that hold most of their input in memory."""
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return session_settings(
        spark, get_unset_settings(spark, dict.fromkeys(config_keys, str(TASK_BYTES)))
    )
