"""Roll back files delivered in error, leaving the store as if they had never been loaded.

Each row's lineage records the file that last wrote it, so only rows last written by a withdrawn file change. Each is
rewritten from the best candidate in the remaining files, or else restored to its state before the withdrawn files were
loaded, or else deleted. All tables and the ledger are committed in a single version.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import number_rows
from nutrilake.operators.reshape import union_all
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.operators.sizing import scaled_shuffle_partitions
from nutrilake.plans.cleaning import stage_visits
from nutrilake.plans.load import read_load_report, run_load
from nutrilake.plans.merging import for_each_change, match_key_sql
from nutrilake.plans.validation import ACCEPTED_CONDITION
from nutrilake.schemas import (
    CARGAS,
    CUARENTENA,
    MEDICIONES,
    STORE_TABLES,
    Table,
    typed_fields,
)
from nutrilake.sources.landing import Landing, filter_rows_by_files, read_landing
from nutrilake.sources.scratch import materialize, scratch_scope
from nutrilake.sources.store import Draft, Snapshot, Store, create_output_store

WITHDRAWN = "withdrawn"

# Audit table for the latest withdrawal: the outcome for each affected row and its new source row, if any.
RETIROS = Table(
    "retiros",
    typed_fields("string", "tabla", "clave")
    | {"withdrawn_id": "bigint", "outcome": "string"}
    | typed_fields("bigint", "archivo_id", "fila")
    | typed_fields("double", "peso", "talla"),
)


def run_withdrawal(landing: Landing, store: Store, files: DataFrame) -> Snapshot:
    """Withdraw ``files`` by ``archivo_id`` and publish a new store version, ignoring files that were never loaded.

    The landing zone must still contain the rows of the other files loaded in the same version or later.
    """
    draft = store.draft()
    with scratch_scope(store.spark), scaled_shuffle_partitions(landing.rows):
        ledger = draft.read(CARGAS).filter(
            f"{ACCEPTED_CONDITION} OR status = '{WITHDRAWN}'"
        )
        latest = keep_last(ledger, ["archivo_id"], ["version"])
        to_withdraw = latest.filter(ACCEPTED_CONDITION).join(
            files.select("archivo_id"), "archivo_id", "left_semi"
        )
        ledger_updates = {
            "status": lit(WITHDRAWN),
            "run_number": lit(None),
            "version": lit(draft.version),
        }
        draft.append(CARGAS, to_withdraw.withColumns(ledger_updates))
        withdrawn_ids = materialize(to_withdraw.select("archivo_id"), "unwanted")

        base_snapshot, replay_files = _build_replay_plan(draft, landing)
        visits = stage_visits(
            filter_rows_by_files(replay_files, landing.rows), replay_files
        )
        reports = for_each_change(
            draft,
            visits,
            STORE_TABLES,
            partial(_correct_withdrawn_rows, draft, base_snapshot, withdrawn_ids),
        )
        draft.replace(RETIROS, union_all(reports))
        draft.replace(
            CUARENTENA,
            lookup_join(
                draft.read(CUARENTENA), withdrawn_ids, ["archivo_id"], "left_anti"
            ),
        )
    return draft.publish(last_removal=draft.version)


def _build_replay_plan(draft: Draft, landing: Landing) -> tuple[Snapshot, DataFrame]:
    """Return the last snapshot before any withdrawn file was loaded, and the files to replay on it in load order."""
    ledger = draft.read(CARGAS).filter(
        f"{ACCEPTED_CONDITION} OR status = '{WITHDRAWN}'"
    )
    withdrawn_ids = ledger.filter(f"status = '{WITHDRAWN}'").select("archivo_id")
    first_version = (
        ledger.join(withdrawn_ids, "archivo_id", "left_semi")
        .agg(F.min("version"))
        .first()[0]
        or draft.version
    )
    later_loads = keep_last(ledger, ["archivo_id"], ["version"]).filter(
        f"{ACCEPTED_CONDITION} AND version >= {first_version}"
    )
    order_cols = (
        ["ruta", "archivo_id"]
        if draft.notes.get("in_path_order")
        else ["version", "ruta", "archivo_id"]
    )
    replay_files = number_rows(later_loads, order_cols, "batch_seq")
    missing_file = replay_files.join(
        landing.rows.select("archivo_id").distinct(), "archivo_id", "left_anti"
    ).first()
    if missing_file:
        raise ValueError(
            f"the rows of {missing_file.ruta} are needed again, but the landing no longer has them"
        )
    return draft.store.snapshot(first_version - 1), replay_files


def _correct_withdrawn_rows(
    draft: Draft,
    before: Snapshot,
    unwanted: DataFrame,
    table: Table,
    offered: DataFrame,
) -> DataFrame:
    """Rewrite, restore or delete the rows last written by the ``unwanted`` files, and return each row's outcome."""
    affected = lookup_join(
        draft.read(table, lineage=True), unwanted, ["archivo_id"], "left_semi"
    )
    affected = materialize(
        affected.select(*dict.fromkeys(["_id", *table.match_key]), "archivo_id"),
        "tainted",
    )
    previous = before.read_or_empty(table, lineage=True)
    sources = [
        offered.selectExpr("*", "true AS is_offer"),
        previous.selectExpr("*", "false AS is_offer"),
    ]
    candidates = split_by_key_bitmap(union_all(sources), affected, ["_id"]).possible
    replacements = keep_last(candidates, ["_id"], ["is_offer"]).withColumn(
        "write_version", lit(draft.version)
    )
    corrections = materialize(
        affected.join(
            replacements.selectExpr("_id", "struct(*) AS new"), "_id", "left"
        ),
        "corrections",
    )

    updates = corrections.filter("new IS NOT NULL").select("new.*")
    draft.upsert(table, updates, removed=corrections.filter("new IS NULL").drop("new"))
    return corrections.selectExpr(
        f"'{table.name}' AS tabla",
        f"{match_key_sql(table)} AS clave",
        "archivo_id AS withdrawn_id",
        "CASE WHEN new IS NULL THEN 'removed' WHEN new.is_offer THEN 'rewritten' ELSE 'restored' END AS outcome",
        *[
            f"IF(new.is_offer, new.{lineage_col}, NULL) AS {lineage_col}"
            for lineage_col in ("archivo_id", "fila")
        ],
        *(["new.peso", "new.talla"] if table is MEDICIONES else []),
    )


def withdraw_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, days: int = 90
) -> DataFrame:
    """Load the workbooks, withdraw those within ``days`` of the latest accepted arrival, and return the changed rows."""
    landing = read_landing(spark, data_dir)
    store = create_output_store(spark, store_dir, base=data_dir)
    accepted = landing.files.join(
        read_load_report(run_load(landing, store)).filter(ACCEPTED_CONDITION),
        "archivo_id",
        "left_semi",
    )
    last_day = accepted.selectExpr("max(unix_date(date(recibido)))").first()[0] or 0
    recent_files = accepted.filter(f"unix_date(date(recibido)) >= {last_day - days}")
    return run_withdrawal(landing, store, recent_files).read(RETIROS)
