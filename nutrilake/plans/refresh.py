"""Incrementally refresh a published grouped result without regrouping the whole store.

Store lineage identifies the children affected by a change. Only their measurements are rejoined,
in both the previous and the current snapshot. This identifies the groups they leave or enter, and
only the result partitions containing those groups are read and rewritten.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, forall, zip_with

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.compare import null_safe_equals
from nutrilake.operators.lookup import equi_join, lookup_join
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.operators.sizing import coalesce_if_tiny, is_small
from nutrilake.plans.grouping import run_grouping
from nutrilake.plans.groups import (
    CHILD_IDS,
    aggregate_groups,
    with_group_names,
    with_group_ids_from_enriched,
)
from nutrilake.plans.load import run_load
from nutrilake.plans.snowflake import read_child_attributes
from nutrilake.schemas import (
    AGRUPADAS,
    CANTONES,
    COMPRESSION_OPTIONS,
    DETAIL_FIELDS,
    GROUP_COLUMNS,
    GROUP_IDS,
    INTERVALOS,
    MEDICIONES,
    NINOS,
    NIVELES,
    PAGINADAS,
    PARROQUIAS,
    POR_SEXO,
    PROVINCIAS,
    Table,
)
from nutrilake.sources.landing import read_landing
from nutrilake.sources.scratch import materialize, scratch_scope
from nutrilake.sources.store import Snapshot, Store, create_output_store

# The lookup tables that describe a group, each mapped to the foreign key that references it.
_FOREIGN_KEY_BY_TABLE = {
    PARROQUIAS: "parroquia_id",
    CANTONES: "canton_id",
    PROVINCIAS: "provincia_id",
    INTERVALOS: "idintervalo",
    NIVELES: "idnivel",
}


def run_refresh(store: Snapshot, results: Store) -> Snapshot:
    """Publish the grouped result for ``store`` by incremental refresh or full recompute, whichever is cheaper.

    The previous result must be unpaginated and come from an earlier version of the same store. If the store is
    small enough to broadcast, a full recompute is faster than tracking its changes.
    """
    previous_result = results.snapshot()
    if previous_result.has(PAGINADAS):
        raise ValueError(f"{PAGINADAS.name} cannot be refreshed; group the store again")
    since = previous_result.notes.get("grouped_version", 0)
    if since > store.version:
        raise ValueError(
            f"the result already holds store version {since}, which is later than {store.version}"
        )
    # Deleted rows leave no lineage, so they force a full recompute.
    supports_incremental = (
        previous_result.has(AGRUPADAS) and store.notes.get("last_removal", 0) <= since
    )
    if supports_incremental and not is_small(store.read(MEDICIONES)):
        return apply_changes(store, results)
    return run_grouping(store, results)


def apply_changes(store: Snapshot, results: Store) -> Snapshot:
    """Insert, update and delete the groups changed by loads and compactions since the previous result."""
    previous_result = results.snapshot()
    draft = results.draft()
    since = previous_result.notes["grouped_version"]
    previous_store = store.store.snapshot(since)
    with scratch_scope(results.spark):
        members = _find_changed_members(previous_store, store)
        children = materialize(
            _find_affected_children(store, since, members), "children"
        )
        new_entries = materialize(
            _get_child_entries(children, store), "entries", **COMPRESSION_OPTIONS
        )
        renamed = (
            [] if members is None else [_find_renamed_groups(previous_result, store)]
        )
        affected_ids = union_all(
            df.select(*GROUP_IDS)
            for df in (
                _get_child_entries(children, previous_store),
                new_entries,
                *renamed,
            )
        )
        groups = materialize(coalesce_if_tiny(affected_ids).distinct(), "groups")

        old_entries = _filter_by_keys(
            previous_result.read_near(AGRUPADAS, groups), groups
        ).selectExpr(*GROUP_IDS, "inline(mediciones_detalle)")
        rebuilt = aggregate_groups(
            _exclude_children(old_entries, children).unionByName(new_entries)
        )
        draft.upsert(AGRUPADAS, with_group_names(rebuilt, store), removed=groups)
    draft.replace(POR_SEXO, _update_counts_by_sex(previous_result, draft))
    return draft.publish(grouped_version=store.version)


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns, "left_semi", null_safe=True)


def _exclude_children(entries: DataFrame, children: DataFrame) -> DataFrame:
    """Drop the entries of ``children``. Entries that the bitmap filter shows cannot match bypass the shuffle join."""
    candidates, *unmatched = (
        [entries]
        if is_small(children)
        else split_by_key_bitmap(entries, children, ["nino_id"])
    )
    return union_all(
        [
            lookup_join(candidates, children, ["nino_id"], "left_anti", null_safe=True),
            *unmatched,
        ]
    )


def _prefilter_by_children(df: DataFrame, children: DataFrame) -> DataFrame:
    """Filter to the rows of ``children`` without a shuffle. The result may include false positives."""
    return (
        _filter_by_keys(df, children)
        if is_small(children)
        else split_by_key_bitmap(df, children, ["nino_id"]).possible
    )


def _get_child_entries(children: DataFrame, store: Snapshot) -> DataFrame:
    """Return the children's measurements with their group ids as of the given snapshot."""
    stored_children = _prefilter_by_children(
        read_child_attributes(store, *CHILD_IDS), children
    )
    attributes = materialize(
        children.join(stored_children, "nino_id", "left"), "attributes"
    )
    measurements = _prefilter_by_children(store.read(MEDICIONES), children)
    return with_group_ids_from_enriched(
        lookup_join(measurements, attributes, ["nino_id"], "inner", null_safe=True),
        store,
    )


def _find_changed_members(
    previous_store: Snapshot, store: Snapshot
) -> DataFrame | None:
    """Return the added or updated dimension members by foreign key name (``code``) and ``_id``, or None if none changed."""
    versions = [
        snapshot.read_apart_from(table, other).selectExpr(
            f"'{foreign_key}' AS code",
            "_id",
            f"array({', '.join(table.columns)}) AS cells",
        )
        for table, foreign_key in _FOREIGN_KEY_BY_TABLE.items()
        for snapshot, other in ((previous_store, store), (store, previous_store))
    ]
    change_flags = {"added": "count(*) = 1", "altered": "min(cells) != max(cells)"}
    members = summarise(
        coalesce_if_tiny(union_all(versions)), ["code", "_id"], **change_flags
    )
    changed = materialize(members.filter("added OR altered"), "members")
    return None if changed.isEmpty() else changed


def _select_member_ids(members: DataFrame, table: Table) -> DataFrame:
    return members.filter(f"code = '{_FOREIGN_KEY_BY_TABLE[table]}'").selectExpr(
        f"_id AS {_FOREIGN_KEY_BY_TABLE[table]}"
    )


def _find_affected_children(
    store: Snapshot, since: int, members: DataFrame | None
) -> DataFrame:
    """Return the children whose measurements may have changed values or groups; null represents rows without a child.

    Covers rewritten rows and rows that reference a late-arriving parish, age band or level.
    """
    measurements = [store.written_since(MEDICIONES, since)]
    children = [store.written_since(NINOS, since)]
    if members is not None:
        added = members.filter("added")
        measurements.append(
            _filter_by_keys(
                store.read(MEDICIONES), _select_member_ids(added, PARROQUIAS)
            )
        )
        children += [
            _filter_by_keys(store.read(NINOS), _select_member_ids(added, table))
            for table in (INTERVALOS, NIVELES)
        ]
    return (
        union_all(measurements)
        .select("nino_id")
        .union(union_all(children).select("_id"))
        .distinct()
    )


def _find_renamed_groups(result: Snapshot, store: Snapshot) -> DataFrame:
    """Return the groups whose names or parent geography no longer match the store, without reading their detail arrays."""
    group_struct = f"struct({', '.join(GROUP_COLUMNS)})"
    published = result.read(AGRUPADAS).selectExpr(
        *GROUP_IDS, f"{group_struct} AS published"
    )
    return (
        with_group_names(published, store)
        .filter(f"published != {group_struct}")
        .select("published.*")
    )


def _update_counts_by_sex(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the counts by sex after applying the deltas from the rewritten partitions."""
    deltas = [
        snapshot.read_apart_from(AGRUPADAS, other).selectExpr(
            "sexo", f"{sign}L AS agrupaciones", f"{sign} * n_mediciones AS n_mediciones"
        )
        for snapshot, other, sign in ((before, after, -1), (after, before, 1))
    ]
    counts = coalesce_if_tiny(union_all([before.read(POR_SEXO), *deltas]))
    totals = summarise(
        counts,
        ["sexo"],
        agrupaciones="sum(agrupaciones)",
        n_mediciones="sum(n_mediciones)",
    )
    return totals.filter("agrupaciones > 0")


def _entries_equal(old: Column, new: Column) -> Column:
    return reduce(
        and_,
        (
            null_safe_equals(old[field], new[field], MEDICIONES.fields[field])
            for field in DETAIL_FIELDS
        ),
    )


def diff_groups(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the groups added, changed or removed between two results. Shared partitions are not read.

    Detail arrays are compared element-wise only if their hashes differ and all other group columns match.
    """
    summary_fields = ", ".join([*GROUP_COLUMNS, "total_ninos_unicos", "n_mediciones"])
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_inputs = ", ".join(
        f"entry.{field}, entry.{field} IS NULL" for field in DETAIL_FIELDS
    )
    old, new = (
        result.read_apart_from(AGRUPADAS, other).selectExpr(
            *GROUP_IDS,
            f"struct({summary_fields}) AS {side}",
            f"mediciones_detalle AS {side}_entries",
            f"xxhash64(transform(mediciones_detalle, entry -> xxhash64({hash_inputs}))) AS {side}_hash",
        )
        for side, result, other in (("old", before, after), ("new", after, before))
    )
    joined = equi_join(old, new, GROUP_IDS, "full", null_safe=True).filter(
        "NOT (old <=> new AND old_hash = new_hash)"
    )
    mismatches = materialize(joined.select(*GROUP_IDS, "old", "new"), "unequal")
    hash_mismatches = materialize(
        mismatches.filter("old <=> new").select(*GROUP_IDS), "doubtful"
    )
    details = equi_join(
        _filter_by_keys(old, hash_mismatches),
        _filter_by_keys(new, hash_mismatches),
        GROUP_IDS,
        "inner",
        null_safe=True,
    )
    entries_match = forall(
        zip_with("old_entries", "new_entries", _entries_equal),
        lambda is_equal: is_equal,
    )
    detail_only_changes = details.filter(expr("old <=> new") & ~entries_match).select(
        *mismatches.columns
    )
    changes = mismatches.filter("NOT (old <=> new)").unionByName(detail_only_changes)
    return changes.selectExpr(
        *GROUP_IDS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS outcome",
        *[
            f"coalesce({side}.n_mediciones, 0) AS {side}_mediciones"
            for side in ("old", "new")
        ],
        *[
            f"coalesce({side}.total_ninos_unicos, 0) AS {side}_ninos"
            for side in ("old", "new")
        ],
    )


def refresh_changed_groups(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Group the store, load the landed workbooks, refresh the result, and return the groups that differ."""
    store = create_output_store(spark, store_dir, base=data_dir)
    results = create_output_store(spark, result_dir)
    initial = store.snapshot()
    landing = read_landing(spark, data_dir)
    before, loaded = run_concurrently(
        spark,
        [lambda: run_grouping(initial, results), lambda: run_load(landing, store)],
    )
    return diff_groups(before, apply_changes(loaded, results))
