"""Load files incrementally as they arrive, with the same result as a batch load of the whole folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.plans.load import apply_files
from nutrilake.plans.merging import read_with_outcome
from nutrilake.plans.upserts import with_stored_id
from nutrilake.plans.validation import validate
from nutrilake.schemas import ARCHIVOS, ATENCIONES, MEDICIONES, STORE_TABLES, Table
from nutrilake.sources.landing import (
    WORKBOOK_PATTERN,
    Landing,
    matches_pattern,
    filter_rows_by_files,
    read_table,
)
from nutrilake.sources.store import Draft, Store, create_output_store
from nutrilake.streaming.replay import replay, assign_waves_by_time
from nutrilake.streaming.runner import process_available, read_inbox


def load_arrivals(
    inbox: str,
    landing_dir: str,
    store: Store,
    tables: Sequence[Table] = STORE_TABLES,
    pattern: str = WORKBOOK_PATTERN,
) -> None:
    """Load the files listed in the ``archivos`` rows added to ``inbox`` since the last call.

    Their rows must already be in the ``atenciones`` table of ``landing_dir``. A late-arriving file inserts
    new keys but does not overwrite values written by a file whose path sorts after its own.
    """

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        files_df = batch_df.filter(matches_pattern(col("ruta"), pattern))
        visits_df = filter_rows_by_files(
            files_df, read_table(store.spark, landing_dir, ATENCIONES)
        )
        run_id = draft.notes["run"] = draft.notes.get("run", 0) + 1
        draft.notes.setdefault("first_run", run_id)
        draft.notes["in_path_order"] = True
        apply_files(
            draft,
            visits_df,
            validate(Landing(files_df, visits_df)),
            run_id,
            tables,
            in_path_order=True,
        )

    process_available(read_inbox(store.spark, inbox, ARCHIVOS), store, load_batch)


def stream_load_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the landed workbooks, in arrival order, into the measurements of a store based on ``data_dir``."""
    store = create_output_store(spark, store_dir, base=data_dir)
    initial_snapshot = store.snapshot()
    files_df = read_table(spark, data_dir, ARCHIVOS)
    replay(
        files_df,
        assign_waves_by_time(files_df, "recibido"),
        lambda inbox: load_arrivals(inbox, data_dir, store, [MEDICIONES]),
    )
    return with_stored_id(
        read_with_outcome(store.snapshot(), MEDICIONES, since=initial_snapshot.version)
    )
