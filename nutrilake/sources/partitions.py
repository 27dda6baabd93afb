"""Hash-partition keyed tables by their match key, so that a change rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.lookup import equi_join
from nutrilake.operators.reshape import union_all
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.operators.sizing import (
    UNKNOWN_BYTES,
    coalesce_if_tiny,
    is_small,
    scanned_bytes,
)
from nutrilake.schemas import Table
from nutrilake.sources.filesystem import Location
from nutrilake.sources.tables import conform_to_schema

PARTITION_SETTING = "spark.nutrilake.partitionBytes"
DEFAULT_PARTITION_BYTES = 32 * 1024 * 1024
MAX_PARTITIONS = 16_384
# Every change adds a file to a partition. Files are compacted above this many per target-sized partition.
MAX_FILES = 8

PARTITION_COLUMN = "particion"


def _estimate_full_partitions(rows: DataFrame) -> int:
    size_bytes = scanned_bytes(rows)
    target_bytes = int(
        rows.sparkSession.conf.get(PARTITION_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    return size_bytes // target_bytes if size_bytes < UNKNOWN_BYTES else 0


def choose_partition_count(rows: DataFrame, table: Table) -> int:
    """Choose a power-of-two partition count from the input file size, so that it changes only when the data doubles."""
    return (
        min(1 << _estimate_full_partitions(rows).bit_length(), MAX_PARTITIONS)
        if table.key
        else 1
    )


def choose_task_count(rows: DataFrame, num_partitions: int) -> int:
    """Choose a multiple of ``num_partitions``, so that distributing rows by key hash gives each task one partition."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_partitions * min(max(cores // num_partitions, 2), MAX_FILES // 2)


def _partition_id(table: Table, num_partitions: int) -> Column:
    return pmod(xxhash64(*table.match_key), lit(num_partitions))


def cluster_by_partition(
    rows: DataFrame, table: Table, num_partitions: int
) -> DataFrame:
    """Cluster the rows by partition id, rebalancing them into evenly sized tasks."""
    if num_partitions == 1:
        return rows
    return (
        rows.withColumn(PARTITION_COLUMN, _partition_id(table, num_partitions))
        .hint("rebalance", PARTITION_COLUMN)
        .drop(PARTITION_COLUMN)
    )


def write(
    rows: DataFrame,
    table: Table,
    num_partitions: int,
    path: str,
    file_format: str,
    **options: str,
) -> list[str]:
    """Write the rows in ``num_partitions`` partitions and return the path suffix of each non-empty partition."""
    conformed = conform_to_schema(rows, table)
    if num_partitions == 1:
        conformed.write.save(path, file_format, **table.options, **options)
        return [""]
    with_partition_id = conformed.withColumn(
        PARTITION_COLUMN, _partition_id(table, num_partitions)
    )
    with_partition_id.write.save(
        path, file_format, partitionBy=PARTITION_COLUMN, **table.options, **options
    )
    return [
        f"/{name}"
        for name in Location(rows.sparkSession, path).names()
        if name.startswith(PARTITION_COLUMN)
    ]


def find_affected_folders(
    folders: list[str], keys: DataFrame, table: Table, num_partitions: int
) -> list[str]:
    """Return the partition folders that the keys hash to. Collects at most one id per partition to the driver."""
    if num_partitions == 1:
        return folders
    affected_names = {
        f"{PARTITION_COLUMN}={partition_id}"
        for (partition_id,) in keys.select(_partition_id(table, num_partitions))
        .distinct()
        .collect()
    }
    return [folder for folder in folders if folder.rpartition("/")[2] in affected_names]


def merge_changes(
    existing: DataFrame,
    changes: DataFrame,
    table: Table,
    num_partitions: int,
    num_affected: int,
) -> DataFrame:
    """Upsert the changes into the rows of the ``num_affected`` partitions, deleting those marked ``_removed``.

    Existing rows that the key bitmap proves unchanged go directly from their old files to the new ones.
    """
    if is_small(existing):
        combined = union_all([existing.withColumn("_removed", lit(None)), changes])
        latest = keep_last(
            coalesce_if_tiny(combined),
            table.key,
            ["_removed IS NOT NULL", "NOT _removed"],
        )
        return cluster_by_partition(
            latest.filter("_removed IS NOT TRUE"), table, num_partitions
        )
    candidates, unchanged = split_by_key_bitmap(existing, changes, table.key)
    # Spark underestimates the size of the key columns and would otherwise broadcast millions of keys.
    changed_keys = changes.select(*table.key).hint(
        "broadcast" if is_small(changes) else "merge"
    )
    unmatched = equi_join(
        candidates, changed_keys, table.key, "left_anti", null_safe=True
    )
    merged = union_all([unmatched, changes.filter("NOT _removed")])
    if len(existing.inputFiles()) > MAX_FILES * max(
        num_affected, _estimate_full_partitions(existing)
    ):
        return cluster_by_partition(
            union_all([unchanged, merged]), table, num_partitions
        )
    return union_all([unchanged, cluster_by_partition(merged, table, num_partitions)])
