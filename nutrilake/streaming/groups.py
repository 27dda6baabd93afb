"""Incrementally update distinct child and measurement counts per group as measurements arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.plans.groups import with_group_ids, with_group_names
from nutrilake.schemas import GROUP_IDS, MEDICIONES, Table, typed_fields
from nutrilake.sources.store import (
    Draft,
    Snapshot,
    Store,
    create_output_store,
    read_store,
)
from nutrilake.streaming.distinct import RunningCounts
from nutrilake.streaming.replay import assign_waves_by_hash, replay
from nutrilake.streaming.runner import process_available, read_inbox

GROUP_COUNTS = Table(
    "conteos_por_grupo",
    typed_fields("string", *GROUP_IDS)
    | typed_fields("bigint", "total_ninos_unicos", "n_mediciones"),
    key=GROUP_IDS,
)


def update_group_counts(inbox: str, dimensions: Snapshot, output: Store) -> None:
    """Update the counts per group with the measurements added to ``inbox`` since the last call."""
    counts = RunningCounts(
        GROUP_IDS, {"total_ninos_unicos": "nino_id"}, rows="n_mediciones"
    )

    def upsert_counts(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(
            GROUP_COUNTS, counts.totals(batch_df, draft.read_or_empty(GROUP_COUNTS))
        )

    process_available(
        counts.track(
            with_group_ids(read_inbox(output.spark, inbox, MEDICIONES), dimensions)
        ),
        output,
        upsert_counts,
    )


def stream_group_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored measurements and return the final counts per group."""
    snapshot = read_store(spark, data_dir)
    output = create_output_store(spark, output_dir)
    replay(
        snapshot.read(MEDICIONES),
        assign_waves_by_hash("_id"),
        lambda inbox: update_group_counts(inbox, snapshot, output),
    )
    return with_group_names(output.snapshot().read_or_empty(GROUP_COUNTS), snapshot)
