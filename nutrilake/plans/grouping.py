"""Aggregation job that rebuilds the grouped result table from the store and reports on it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutrilake.concurrency import run_concurrently
from nutrilake.operators.ordering import top_n
from nutrilake.operators.sizing import coalesce_if_tiny
from nutrilake.plans import group_metrics
from nutrilake.plans.groups import (
    group_entries,
    build_grouped_table,
    can_broadcast_names,
    aggregate_groups,
    with_group_names,
)
from nutrilake.plans.load import run_load
from nutrilake.schemas import AGRUPADAS, GROUP_IDS, PAGINADAS, POR_SEXO, UNIDAS
from nutrilake.sources.landing import read_landing
from nutrilake.sources.partitions import choose_partition_count, choose_task_count
from nutrilake.sources.scratch import get_source_folder, new_scratch_path, scratch_scope
from nutrilake.sources.store import (
    Draft,
    Snapshot,
    Store,
    create_output_store,
    read_store,
)

log = logging.getLogger(__name__)

SAMPLE_GROUPS = 3
SAMPLE_ENTRIES = 5
MAX_SEX_VALUES = 20


@dataclass(frozen=True)
class GroupingReport:
    """Operational summary of an aggregation run. Its size is bounded and truncated sections are labelled."""

    joined_schema: StructType
    grouped_schema: StructType
    samples: list[Row]
    totals: Row
    by_level: list[Row]
    by_sex: list[Row]
    by_sex_folder: str

    def __str__(self) -> str:
        reported_group_count = sum(row.agrupaciones for row in self.by_sex)
        truncation_note = (
            f"cut to the first {MAX_SEX_VALUES}; "
            if reported_group_count < self.totals.total_agrupaciones
            else ""
        )
        sections = {
            "Joined schema": self.joined_schema.treeString(),
            "Grouped schema": self.grouped_schema.treeString(),
            f"Sample groups (lists cut to the first {SAMPLE_ENTRIES} of n_mediciones entries)": _format_rows(
                self.samples
            ),
            "Totals": _format_rows([self.totals]),
            f"Groups by level (top {group_metrics.TOP_LEVELS})": _format_rows(
                self.by_level
            ),
            f"Groups by sex ({truncation_note}all are in {self.by_sex_folder})": _format_rows(
                self.by_sex
            ),
        }
        return "\n".join(f"{title}\n{text}" for title, text in sections.items())


def _format_rows(rows: list[Row]) -> str:
    return "".join(f"  {row.asDict(recursive=True)}\n" for row in rows)


def run_grouping(
    store: Snapshot, result_store: Store, page_size: int | None = None
) -> Snapshot:
    """Aggregate ``store`` and publish the groups to ``result_store``, replacing any previous result.

    By default, writes ``mediciones_agrupadas`` with one row per group regardless of size. Set ``page_size``
    to write ``mediciones_paginadas`` instead when a group is too large for a single row.
    """
    draft = result_store.draft()
    for table in (AGRUPADAS, PAGINADAS):
        draft.folders.pop(table.name, None)
    with scratch_scope(result_store.spark):
        _write_groups(draft, store, page_size)
    draft.replace(POR_SEXO, group_metrics.groups_by_sex(_read_group_summaries(draft)))
    return draft.publish(grouped_version=store.version)


def _write_groups(draft: Draft, store: Snapshot, page_size: int | None) -> None:
    """Write the groups, building detail arrays in the write tasks where possible to avoid a second shuffle."""
    table, groups_df = build_grouped_table(store, page_size)
    num_partitions = choose_partition_count(groups_df, table)
    if table is PAGINADAS or num_partitions == 1 or not can_broadcast_names(store):
        return draft.replace(table, groups_df)
    clustered_df = aggregate_groups(
        group_entries(store), choose_task_count(groups_df, num_partitions)
    )
    draft.replace_clustered(
        table, with_group_names(clustered_df, store), num_partitions
    )


def _read_group_summaries(result: Snapshot) -> DataFrame:
    return (
        result.read(PAGINADAS).filter("pagina = 1")
        if result.has(PAGINADAS)
        else result.read(AGRUPADAS)
    )


def read_groups(result: Snapshot) -> DataFrame:
    """Read the published groups with their 14 key columns, distinct child count and detail array."""
    return result.read(AGRUPADAS).drop("n_mediciones")


def build_grouping_report(result: Snapshot) -> GroupingReport:
    """Build and log a report for a published result. Metrics use its key columns without rebuilding the groups."""
    groups_df = _read_group_summaries(result)
    sex_counts_df = coalesce_if_tiny(result.read(POR_SEXO))
    report_dfs = [
        groups_df.limit(SAMPLE_GROUPS).withColumn(
            "mediciones_detalle", F.slice("mediciones_detalle", 1, SAMPLE_ENTRIES)
        ),
        sex_counts_df.selectExpr(
            "coalesce(sum(agrupaciones), 0) AS total_agrupaciones",
            "sum(n_mediciones) / sum(agrupaciones) AS promedio_mediciones_por_grupo",
        ),
        group_metrics.top_levels(groups_df),
        top_n(
            sex_counts_df.drop("n_mediciones"),
            MAX_SEX_VALUES,
            group_metrics.group_count_order("sexo"),
        ),
    ]
    samples, (totals,), by_level, by_sex = run_concurrently(
        groups_df.sparkSession, [df.collect for df in report_dfs]
    )
    schemas = StructType.fromDDL(UNIDAS.schema), groups_df.schema
    report = GroupingReport(
        *schemas, samples, totals, by_level, by_sex, get_source_folder(sex_counts_df)
    )
    log.info("grouped store version %d\n%s", result.notes["grouped_version"], report)
    return report


def _group_and_report(store: Snapshot, result_dir: str | None) -> DataFrame:
    result = run_grouping(store, create_output_store(store.store.spark, result_dir))
    build_grouping_report(result)
    return read_groups(result)


def group_measurements(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Aggregate the store in ``data_dir`` and publish groups with distinct child counts and nested details."""
    return _group_and_report(read_store(spark, data_dir), result_dir)


def load_and_group(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Load the landed workbooks into the store, then aggregate the resulting snapshot."""
    snapshot = run_load(
        read_landing(spark, data_dir),
        create_output_store(spark, store_dir, base=data_dir),
    )
    return _group_and_report(snapshot, result_dir)


def page_grouped_detail(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Publish the groups with paginated detail arrays to keep row size bounded."""
    return run_grouping(
        read_store(spark, data_dir), create_output_store(spark, result_dir), page_size
    ).read(PAGINADAS)


def explode_groups(result: Snapshot) -> DataFrame:
    """Explode the published detail arrays into one row per entry, with its group IDs and 1-based position."""
    group_cols = [*GROUP_IDS, "total_ninos_unicos"]
    entries_df = result.read(AGRUPADAS).selectExpr(
        *group_cols, "posexplode(mediciones_detalle) AS (place, entry)"
    )
    return entries_df.selectExpr(*group_cols, "place + 1 AS posicion", "entry.*")


def unnest_grouped_detail(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Publish one nested JSON document per group, then read the documents back and flatten their detail arrays."""
    document_store = Store(
        spark, documents_dir or new_scratch_path(spark, "documents"), file_format="json"
    )
    return explode_groups(run_grouping(read_store(spark, data_dir), document_store))
