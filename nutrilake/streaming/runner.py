"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from nutrilake.schemas import Table
from nutrilake.session import session_settings
from nutrilake.sources.filesystem import Location
from nutrilake.sources.scratch import scratch_scope
from nutrilake.sources.store import Draft, Store

# Limits the input size of a micro-batch, which also bounds its number of rows per key.
MAX_BYTES_PER_BATCH = 16 * 1024**3

# Use RocksDB because the streams keep per-child state without a watermark, which would outgrow the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint writer spawns dozens of processes per file
# unless Hadoop's native library is available. Hadoop also already writes its own checksums there.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# A streaming query copies the session config on startup, so queries must start one at a time.
_start_lock = Lock()


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the table's declared schema."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(MAX_BYTES_PER_BATCH),
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(inbox)


def process_available(
    stream_df: DataFrame, store: Store, apply_batch: Callable[[Draft, DataFrame], None]
) -> None:
    """Process all input that has arrived since the last call, then stop.

    ``apply_batch`` writes a micro-batch to a draft, which is published with the query ID and batch ID.
    After a failure Spark retries the last batch, and those IDs show whether it was already committed.
    The checkpoint is kept inside the store so the two stay in sync; as a result, only one stream
    can write to a given store.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        batch_key = {
            "stream": store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            "id": batch_id,
        }
        if draft.notes.get("last_batch") == batch_key:
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            apply_batch(draft, batch_df)
        draft.publish(last_batch=batch_key)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(availableNow=True)
    )
    checkpoint_dir = str(Location(store.spark, f"{store.root}/_checkpoint"))
    with _start_lock, session_settings(
        store.spark, _stream_settings(store.spark, checkpoint_dir)
    ):
        query = writer.start(checkpointLocation=checkpoint_dir)
    query.awaitTermination()


def _stream_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    """Return the default streaming settings, excluding any already set on the session."""
    defaults = STATE_SETTINGS | (
        MOUNTED_CHECKPOINT_SETTINGS if checkpoint_dir.startswith("file:") else {}
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
