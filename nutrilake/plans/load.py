"""Load pipeline: validate and clean landed files, merge them into the store, and record each file.

The eight tables, the quarantined rows and the ledger of processed files are published atomically
as one version, so a file is either fully loaded and recorded, or not loaded at all.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.compare import checksum
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.operators.sizing import coalesce_if_tiny, scaled_shuffle_partitions
from nutrilake.plans.cleaning import stage_visits
from nutrilake.plans.merging import match_key_sql, merge_visits
from nutrilake.plans.validation import ACCEPTED_CONDITION, MAX_LOGGED_FILES, validate
from nutrilake.plans.visits import with_clean_names
from nutrilake.schemas import CARGAS, CUARENTENA, MEDICIONES, STORE_TABLES, Table
from nutrilake.sources.landing import Landing, filter_rows_by_files, read_landing
from nutrilake.sources.scratch import get_source_folder, materialize, scratch_scope
from nutrilake.sources.store import Snapshot, Store, create_output_store
from nutrilake.sources.tables import TableReader, TableWriter

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "archivo_id",
    "ruta",
    "batch_seq",
    "status",
    "rows_read",
    "quarantined",
    "inserted",
    "updated",
)


def run_load(
    landing: Landing, store: Store, steps: int = 1, resume: bool = False
) -> Snapshot:
    """Load the landed files into the store and return the resulting snapshot.

    ``steps`` splits the files across that many versions to limit the work lost on
    failure. ``resume`` continues the previous load, skipping files it already processed.
    """
    *_, snapshot = load_in_steps(landing, store, steps, resume)
    log_report(read_load_report(snapshot))
    return snapshot


def load_in_steps(
    landing: Landing, store: Store, steps: int = 1, resume: bool = False
) -> Iterator[Snapshot]:
    """Load the files in order, in up to ``steps`` chunks, and yield each snapshot once it is published."""
    initial = store.snapshot()
    run = initial.notes.get("run", 0) + 1
    first_run = initial.notes.get("first_run", run) if resume else run
    pending = validate(landing)
    if first_run < run:
        pending = materialize(
            pending.join(
                read_load_report(initial), ["archivo_id", "ruta"], "left_anti"
            ),
            "pending",
        )
    for files in _split_in_load_order(pending, steps):
        draft = store.draft()
        rows = (
            filter_rows_by_files(files, landing.rows)
            if steps > 1 or resume
            else landing.rows
        )
        apply_files(draft, rows, files, run)
        yield draft.publish(run=run, first_run=first_run)


def _split_in_load_order(files: DataFrame, steps: int) -> list[DataFrame]:
    """Split the files into consecutive chunks with roughly equal numbers of accepted files."""
    if steps <= 1:
        return [files]
    quantiles = [step / steps for step in range(1, steps + 1)]
    ends = sorted(
        {
            int(end)
            for end in files.filter(ACCEPTED_CONDITION).approxQuantile(
                "batch_seq", quantiles, 1e-4
            )
        }
    )[:-1]
    starts = [0, *ends]
    chunks = [
        files.filter(f"batch_seq > {start} AND batch_seq <= {end}")
        for start, end in zip(starts, ends)
    ]
    return [*chunks, files.filter(f"batch_seq > {starts[-1]}")]


def apply_files(
    draft: TableWriter,
    rows: DataFrame,
    files: DataFrame,
    run: int,
    tables: Sequence[Table] = STORE_TABLES,
    in_path_order: bool = False,
) -> None:
    """Clean and merge the rows of validated ``files`` into the draft, and append to its quarantine and ledger."""
    spark = rows.sparkSession
    version = lit(draft.version)
    with scratch_scope(spark), scaled_shuffle_partitions(rows):
        visits = stage_visits(rows, files)
        quarantined = with_clean_names(
            visits.filter("quarantine IS NOT NULL")
        ).withColumn("version", version)
        merge = partial(merge_visits, draft, visits, tables, in_path_order)
        run_concurrently(spark, [merge, partial(draft.append, CUARENTENA, quarantined)])
        report = file_report(files, visits, draft)
        draft.append(
            CARGAS, report.withColumns({"run_number": lit(run), "version": version})
        )


def file_report(files: DataFrame, visits: DataFrame, merged: TableReader) -> DataFrame:
    """Add per-file counts of quarantined, inserted and updated visits for the ``merged`` version.

    Only the first visit for a new key counts as an insert. Every other non-quarantined visit counts
    as an update, even if it changes no values.
    """
    quarantine_flags = visits.selectExpr(
        "archivo_id", "quarantine IS NOT NULL AS set_aside"
    )
    inserts = (
        merged.written_since(MEDICIONES, merged.version - 1)
        .filter("insert_version = write_version")
        .selectExpr("insert_archivo_id AS archivo_id", "true AS created")
    )
    counts = summarise(
        union_all([quarantine_flags, inserts]),
        ["archivo_id"],
        quarantined="count_if(set_aside)",
        inserted="count(created)",
        updated="count_if(NOT set_aside) - count(created)",
    )
    return files.join(counts, "archivo_id", "left").fillna(
        0, ["quarantined", "inserted", "updated"]
    )


def read_load_report(snapshot: Snapshot) -> DataFrame:
    """Return the ledger rows for the load that wrote the snapshot, including any runs it resumed."""
    return snapshot.read(CARGAS).filter(f"run_number >= {snapshot.notes['first_run']}")


def log_report(report: DataFrame) -> None:
    """Log counts for the first ``MAX_LOGGED_FILES`` files of a stored report, then its location and totals."""
    preview = (
        report.orderBy("ruta")
        .select("ruta", "status", "inserted", "updated", "quarantined")
        .take(MAX_LOGGED_FILES + 1)
    )
    for row in preview[:MAX_LOGGED_FILES]:
        log.info("%s: %s, %d inserted, %d updated, %d quarantined", *row)
    truncation_note = (
        f"the log is cut after {MAX_LOGGED_FILES} files; "
        if len(preview) > MAX_LOGGED_FILES
        else ""
    )
    log.info(
        "%sthe counts of every file are in %s",
        truncation_note,
        get_source_folder(report) or CARGAS.name,
    )
    log_totals(coalesce_if_tiny(report))


def log_totals(report: DataFrame) -> None:
    """Log a report's file counts and its total inserted, updated and quarantined visits."""
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("inserted", "updated", "quarantined")
    }
    totals = summarise(
        report, [], found="count(*)", accepted=f"count_if({ACCEPTED_CONDITION})", **sums
    ).first()
    log.info(
        "%d files found, %d accepted; %d measurements inserted, %d updated, %d quarantined",
        *totals,
    )


def find_differing_tables(left: Snapshot, right: Snapshot) -> list[str]:
    """Return the names of store tables that differ between two snapshots, using checksums to avoid shuffling rows."""

    def checksums_differ(table: Table) -> bool:
        checksums = union_all(
            snapshot.read(table).agg(checksum(*table.columns))
            for snapshot in (left, right)
        )
        return len(set(checksums.collect())) > 1

    mismatch_flags = run_concurrently(
        left.store.spark, [partial(checksums_differ, table) for table in STORE_TABLES]
    )
    return [
        table.name for table, differs in zip(STORE_TABLES, mismatch_flags) if differs
    ]


def load_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the landed workbooks into the store and return a per-file report.

    ``data_dir`` contains the landing tables and the base store; new versions are written to ``store_dir``.
    """
    loaded = run_load(
        read_landing(spark, data_dir),
        create_output_store(spark, store_dir, base=data_dir),
    )
    return read_load_report(loaded).select(*REPORT_COLUMNS)


def bootstrap_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a store from the landed workbooks alone and return the source file and row of each stored row."""
    loaded = run_load(
        read_landing(spark, data_dir), create_output_store(spark, store_dir)
    )
    return union_all(
        loaded.read(table, lineage=True).selectExpr(
            f"'{table.name}' AS tabla",
            f"{match_key_sql(table)} AS clave",
            "archivo_id",
            "fila",
        )
        for table in STORE_TABLES
    )


def reload_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the same files twice to verify idempotency, and return the per-file counts of both loads."""
    landing = read_landing(spark, data_dir)
    store = create_output_store(spark, store_dir, base=data_dir)
    first = run_load(landing, store)
    second = run_load(landing, store)
    if changed_tables := find_differing_tables(first, second):
        raise RuntimeError(
            f"loading the same files again changed {', '.join(changed_tables)}"
        )
    first_counts = read_load_report(first).selectExpr(
        "archivo_id", "status", "inserted AS first_inserted", "updated AS first_updated"
    )
    second_counts = read_load_report(second).selectExpr(
        "archivo_id", "inserted AS second_inserted", "updated AS second_updated"
    )
    return first_counts.join(second_counts, "archivo_id")


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a load halfway, resume it from the ledger, and report both runs."""
    landing = read_landing(spark, data_dir)
    store = create_output_store(spark, store_dir, base=data_dir)
    next(load_in_steps(landing, store, steps=2))
    resumed = run_load(landing, store, resume=True)
    return read_load_report(resumed).select(
        "archivo_id",
        "batch_seq",
        "status",
        "quarantined",
        "inserted",
        "updated",
        "run_number",
    )
