"""Normalize cleaned visits into the eight store tables and merge them with the existing rows.

Merges are last-write-wins in load order: the latest visit for a key sets all of its attributes,
including nulls, so each table needs only one visit per key. Visits are matched to stored keys in
a single aggregation, so that partial aggregation reduces skewed keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, substring

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.classify import surrogate_id, symbol
from nutrilake.functions.compare import row_digest
from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise, union_all, with_key_hash
from nutrilake.operators.sizing import coalesce_if_tiny, is_small, limit_task_input_size
from nutrilake.plans.cleaning import exclude_quarantined, impute_missing_measures
from nutrilake.plans.visits import with_clean_names
from nutrilake.schemas import (
    CANTONES,
    CENTROS_SALUD,
    INTERVALOS,
    LOOKUP_TABLES,
    MEDICIONES,
    NINOS,
    NIVELES,
    PARROQUIAS,
    PROVINCIAS,
    Table,
)
from nutrilake.sources.scratch import materialize
from nutrilake.sources.tables import TableReader, TableWriter

T = TypeVar("T")

# Per-table mapping of target columns to source visit columns; identically named columns are omitted.
# The files have no required visit date, so a measurement uses the child's birth date.
SOURCE_COLUMNS = {
    MEDICIONES: {"diagnostico_id": "atemed_cie10", "fecha": "fecha_nacimiento"},
    NINOS: {"_id": "nino_id"},
    CENTROS_SALUD: {
        "_id": "centro_id",
        "nombre": "ent_nom",
        "simbolo_tipo": "ent_sim_tip_est",
        "descripcion_tipo": "ent_des_tip_est",
    },
    PARROQUIAS: {
        "_id": "parroquia_id",
        "nombre": "ent_des_parr",
        "tipo": "ent_des_tip_parr",
    },
    CANTONES: {"_id": "canton_id", "nombre": "ent_des_cant"},
    PROVINCIAS: {"_id": "provincia_id", "nombre": "ent_des_prov"},
    INTERVALOS: {"_id": "idintervalo", "nombre": "intervalo_edad"},
    NIVELES: {"_id": "idnivel", "descripcion": "nivel"},
}
# Columns derived during normalization, each mapped to its transform and input visit column.
DERIVED_COLUMNS = {
    "idintervalo": (surrogate_id, "intervalo_edad"),
    "idnivel": (surrogate_id, "nivel"),
    "simbolo": (symbol, "nivel"),
}
ORIGIN_COLUMNS = ("archivo_id", "ruta", "batch_seq", "fila")
NEW_ID_DIGITS = 32

# Precedence orders for deduplication: the visit that sorts last is kept for each key.
LAST_ROW_ORDER = ("batch_seq", "fila")
FIRST_ROW_OF_LAST_FILE_ORDER = ("batch_seq", "-fila")


def match_key_sql(table: Table) -> str:
    """Return a SQL expression that concatenates the match key into one string, for cross-table reports."""
    return f"concat_ws('|', {', '.join(table.match_key)})"


def _get_precedence_order(table: Table) -> Sequence[str]:
    return FIRST_ROW_OF_LAST_FILE_ORDER if table is CENTROS_SALUD else LAST_ROW_ORDER


def _get_source_columns(table: Table) -> dict[str, str]:
    target_columns = [
        column for column in table.columns if (table, column) != (MEDICIONES, "_id")
    ]
    return {
        column: SOURCE_COLUMNS[table].get(column, column) for column in target_columns
    }


def _get_visit_column(source: str) -> str:
    return DERIVED_COLUMNS[source][1] if source in DERIVED_COLUMNS else source


def required_visit_columns(tables: Sequence[Table]) -> list[str]:
    """Return the staged visit columns required to merge into ``tables``."""
    columns = {
        _get_visit_column(source)
        for table in tables
        for source in _get_source_columns(table).values()
    }
    return [*ORIGIN_COLUMNS, *sorted(columns), "quarantine"]


def _build_merge_candidates(
    table: Table, visits: DataFrame, origin_columns: Sequence[str]
) -> DataFrame:
    """Project each visit to its match key and an ``offer`` struct of origin and values that sorts by precedence."""
    sources = _get_source_columns(table)
    key = table.match_key
    derived = {
        name: func(col(column))
        for name, (func, column) in DERIVED_COLUMNS.items()
        if name in sources.values()
    }
    value_exprs = [
        f"{source} AS {column}"
        for column, source in sources.items()
        if column not in key
    ]
    fields = dict.fromkeys(
        [*_get_precedence_order(table), *origin_columns, *value_exprs]
    )
    return visits.withColumns(derived).selectExpr(
        *[f"{sources[column]} AS {column}" for column in key],
        f"struct({', '.join(fields)}) AS offer",
    )


def compute_upserts(
    table: Table,
    visits: DataFrame,
    store: TableReader,
    version: int,
    in_path_order: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the rows, with lineage, to upsert into ``table`` at ``version`` from non-quarantined ``visits``.

    If several stored rows share a key, the one with the smallest ``_id`` is replaced. New measurement
    ids are derived from the key, so they are deterministic across task retries. With ``in_path_order``,
    a row from a file whose path sorts later is not overwritten, so files can arrive out of order.
    If given, ``files`` maps each ``batch_seq`` to its file id and path, which are then left out of
    the shuffle and joined back after deduplication.
    """
    key = table.match_key
    candidates = _build_merge_candidates(
        table, visits, ORIGIN_COLUMNS if files is None else LAST_ROW_ORDER
    )
    stored = store.read_near(table, candidates.select(*key))

    preserved_columns = [
        "_id",
        *[column for column in table.lineage if column.startswith("insert_")],
    ]
    path_order_columns = ["ruta", "archivo_id"] if in_path_order else []
    existing = stored.selectExpr(
        *key, f"struct({', '.join(preserved_columns + path_order_columns)}) AS existing"
    )
    file_column = "archivo_id" if files is None else "batch_seq"
    matched = summarise(
        with_key_hash(
            coalesce_if_tiny(union_all([candidates, existing])).dropna(subset=key), key
        ),
        ["_key_hash", *key],
        winner="max(offer)",
        previous="min(existing)",
        **{f"insert_{file_column}": f"min_by(offer.{file_column}, offer.batch_seq)"},
    )
    matched = matched.filter("winner IS NOT NULL").select("*", "winner.*")
    if files is not None:
        matched = lookup_join(matched, files, ["batch_seq"], typical=visits)
        if "insert_archivo_id" in table.lineage:
            insert_aliases = [
                "batch_seq AS insert_batch_seq",
                "archivo_id AS insert_archivo_id",
            ]
            insert_files = files.selectExpr(*insert_aliases)
            aliased_visits = visits.selectExpr(*insert_aliases)
            matched = lookup_join(
                matched, insert_files, ["insert_batch_seq"], typical=aliased_visits
            )
    if in_path_order:
        # Nulls sort first within a struct, so a stored row with no source file is always overwritten.
        matched = matched.filter(
            "(ruta, archivo_id) >= (previous.ruta, previous.archivo_id)"
        )

    insert_values = {"insert_version": lit(version), "write_version": lit(version)}
    if "_id" not in key:
        insert_values["_id"] = substring(row_digest(*key), 1, NEW_ID_DIGITS)
    columns = [
        (
            f"IF(previous IS NULL, {c}, previous.{c}) AS {c}"
            if c in preserved_columns
            else c
        )
        for c in table.stored_fields
    ]
    return matched.withColumns(insert_values).selectExpr(*columns)


def _deduplicate_visits(
    visits: DataFrame, order: Sequence[str], files: DataFrame
) -> DataFrame:
    """Deduplicate visits that differ only in their origin columns, keeping the last by ``order``.

    File and row are packed into one numeric rank, so a task can hash-aggregate its visits instead of sorting them.
    """
    file_expr, row_expr = order
    rank = f"CAST({file_expr} AS decimal(17)) * {10**20} + coalesce(CAST({row_expr} AS decimal(20)), -{10**19})"
    value_columns = [
        column for column in visits.columns if column not in ORIGIN_COLUMNS
    ]
    origin_aggs = {column: f"max_by({column}, _rank)" for column in LAST_ROW_ORDER}
    deduplicated = summarise(
        visits.withColumn("_rank", expr(rank)), value_columns, **origin_aggs
    )
    return lookup_join(deduplicated, files, ["batch_seq"], typical=files).select(
        *visits.columns
    )


def _reduce_merge_candidates(
    visits: DataFrame,
    tables: Sequence[Table],
    order: Sequence[str],
    files: DataFrame | None,
) -> DataFrame:
    """Keep one visit per combination of the keys of ``tables``, which retains the top-ranked visit for every key."""
    key_columns = [_get_visit_column(SOURCE_COLUMNS[table]["_id"]) for table in tables]
    candidates = visits.select(*required_visit_columns(tables))
    if files is not None:
        candidates = _deduplicate_visits(candidates, order, files)
    return with_clean_names(keep_last(candidates, key_columns, order))


def merge_visits(
    draft: TableWriter,
    staged: DataFrame,
    tables: Sequence[Table],
    in_path_order: bool = False,
    files: DataFrame | None = None,
) -> None:
    """Upsert the non-quarantined ``staged`` visits into the draft's ``tables``."""
    for_each_change(draft, staged, tables, draft.upsert, in_path_order, files)


def for_each_change(
    store: TableReader,
    staged: DataFrame,
    tables: Sequence[Table],
    handler: Callable[[Table, DataFrame], T],
    in_path_order: bool = False,
    files: DataFrame | None = None,
) -> list[T]:
    """Call ``handler`` concurrently with each table and its upserts from the staged visits.

    The lookup tables have low cardinality, so those with the same precedence order share one scan of
    the visits, and names are cleaned only after deduplication. Passing the validated ``files`` avoids
    an extra scan of the visits to list them. Task input size is limited because key matching and
    partitioned writes both sort a task's entire input.
    """
    spark = staged.sparkSession
    lookup_tables = [table for table in tables if table in LOOKUP_TABLES]
    large_tables = [table for table in tables if table not in lookup_tables]
    source_files = None
    if not is_small(staged):
        file_rows = staged if files is None else files
        source_files = materialize(
            file_rows.select("batch_seq", "archivo_id", "ruta").distinct(), "origins"
        )

    def merge_table(
        table: Table, visits: DataFrame, files: DataFrame | None = None
    ) -> T:
        return handler(
            table,
            compute_upserts(table, visits, store, store.version, in_path_order, files),
        )

    def merge_large_table(table: Table) -> list[T]:
        return [
            merge_table(
                table,
                exclude_quarantined(
                    impute_missing_measures(staged) if table is MEDICIONES else staged
                ),
                source_files,
            )
        ]

    def merge_lookup_tables(order: Sequence[str]) -> list[T]:
        table_group = [
            table for table in lookup_tables if _get_precedence_order(table) == order
        ]
        candidates = materialize(
            _reduce_merge_candidates(
                exclude_quarantined(staged), table_group, order, source_files
            ),
            "winners",
        )
        return run_concurrently(
            spark, [partial(merge_table, table, candidates) for table in table_group]
        )

    merge_jobs = [partial(merge_large_table, table) for table in large_tables]
    merge_jobs += [
        partial(merge_lookup_tables, order)
        for order in set(map(_get_precedence_order, lookup_tables))
    ]
    with limit_task_input_size(spark):
        return [
            result
            for results in run_concurrently(spark, merge_jobs)
            for result in results
        ]


def read_with_outcome(store: TableReader, table: Table, since: int) -> DataFrame:
    """Read a table with an ``outcome`` column marking each row as inserted, updated or kept after version ``since``."""
    outcome = f"""CASE WHEN insert_version > {since} THEN 'inserted'
                       WHEN write_version > {since} THEN 'updated'
                       ELSE 'kept' END AS outcome"""
    return store.read(table, lineage=True).selectExpr(*table.columns, outcome)
