"""Replay an existing table through a streaming job in batches ("waves") to backfill its state and output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_seconds, xxhash64

from nutrilake.sources.filesystem import Location
from nutrilake.sources.scratch import new_scratch_path

WAVES = 3


def assign_waves_by_hash(key_col: str, num_batches: int = WAVES) -> Column:
    """Assign rows to replay batches by hashing ``key_col``, so rows with the same key arrive together."""
    return pmod(xxhash64(key_col), lit(num_batches))


def assign_waves_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int = WAVES
) -> Column:
    """Assign rows to replay batches of roughly equal size, ordered by ``timestamp_col``."""
    seconds = unix_seconds(col(timestamp_col).cast("timestamp"))
    boundaries = df.withColumn("seconds", seconds).approxQuantile(
        "seconds", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    return sum(((seconds > boundary).cast("int") for boundary in boundaries), lit(0))


def replay(df: DataFrame, batch_expr: Column, job: Callable[[str], None]) -> None:
    """Add all rows, unchanged, to an inbox folder one batch at a time, calling ``job(inbox)`` after each.

    The job stops between batches, so each call after the first resumes from its checkpoint.
    """
    replay_dir = Location(df.sparkSession, new_scratch_path(df.sparkSession, "replay"))
    staging_dir = replay_dir / "waiting"
    inbox = replay_dir / "inbox"
    df.withColumn("wave", batch_expr).write.partitionBy("wave").parquet(
        str(staging_dir)
    )
    batch_ids = sorted(
        int(name.removeprefix("wave="))
        for name in staging_dir.names()
        if name.startswith("wave=")
    )
    for batch_id in batch_ids:
        (staging_dir / f"wave={batch_id}").move_to(inbox / f"wave-{batch_id}")
        job(str(inbox))
