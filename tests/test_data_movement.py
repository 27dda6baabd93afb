"""Tests for which columns the jobs sort and shuffle on large inputs. All rows are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from nutrilake.catalog import QUERIES
from nutrilake.operators import dedupe, sizing
from nutrilake.operators.sizing import SMALL_TABLE_SETTING
from nutrilake.plans.cleaning import read_validated, stage_visits
from nutrilake.plans.grouping import read_groups, run_grouping
from nutrilake.plans.refresh import diff_groups
from nutrilake.schemas import AGRUPADAS, CENTROS_SALUD, CUARENTENA, MEDICIONES
from nutrilake.session import session_settings
from nutrilake.sources.landing import read_landing
from nutrilake.sources.partitions import MAX_FILES, PARTITION_SETTING, merge_changes
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import Store, read_store
from tests.handmade import make_file, make_measurement, make_visit, write_tables
from tests.support import assert_same_rows, physical_plan

# The file list is below the small-table threshold; the files' rows exceed it.
MANY_ROWS_SETTINGS = {
    SMALL_TABLE_SETTING: "6000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CLEANING_JOBS = [
    "reload_batches",
    "rejected_visits",
    "load_and_group",
    "load_batches",
    "bootstrap_store",
    "stream_load_batches",
    "clean_visits",
    "upsert_geography",
    "resume_interrupted_load",
    "upsert_centres",
]


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("landed"),
        archivos=[make_file(1, "a.xlsx")],
        atenciones=[
            make_visit(1, 2),
            make_visit(1, 3),
            make_visit(1, 4, pcte_ide="102"),
        ],
        mediciones=[make_measurement("m1", "102")],
    )


def iter_sort_and_shuffle_schemas(
    plan, node_names=("Sort", "Exchange")
) -> Iterator[str]:
    """Yield the schema of each sort and shuffle node in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    if plan.nodeName() in node_names:
        yield plan.schema().catalogString()
    children = plan.children()
    for index in range(children.size()):
        yield from iter_sort_and_shuffle_schemas(children.apply(index), node_names)


@pytest.fixture
def moved(monkeypatch) -> list[str]:
    """Record the schemas of the rows sorted or shuffled to produce each intermediate table."""
    schemas = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *paths, **options):
        schemas.extend(
            iter_sort_and_shuffle_schemas(
                writer._df._jdf.queryExecution().executedPlan()
            )
        )
        original_parquet(writer, *paths, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return schemas


class RecordedWrite(NamedTuple):
    path: str
    plan: Any


@pytest.fixture
def writes(monkeypatch) -> list[RecordedWrite]:
    """Record the path and physical plan of each intermediate or stored table write."""
    recorded_writes = []

    def make_spy(original_write):
        def write(writer, path, *args, **options):
            recorded_writes.append(
                RecordedWrite(
                    path, writer._df.select("*")._jdf.queryExecution().executedPlan()
                )
            )
            original_write(writer, path, *args, **options)

        return write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return recorded_writes


def get_write_plans(writes: list[RecordedWrite], label: str) -> list:
    plans = [plan for path, plan in writes if f"/{label}" in path]
    assert plans
    return plans


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_sorts_and_shuffles_exclude_raw_rows_and_incoming_measurement_paths(
    spark, landed_dir, moved, name
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        QUERIES[name](spark, landed_dir)
    assert any("pcte_ide" in schema for schema in moved)
    assert not any("pcte_peso" in schema for schema in moved)
    assert not any(
        "talla" in struct and "ruta" in struct
        for struct in re.findall("offer:struct<.*?>", "".join(moved))
    )


def test_group_diff_uses_hashes_that_detect_changes_and_ignore_rounding(
    spark, tmp_path, moved
):
    def build_groups(name: str, overrides: list[dict]):
        rows = [
            make_measurement(str(n), "101", centro_id=str(n), **fields)
            for n, fields in enumerate(overrides)
        ]
        store = read_store(spark, write_tables(tmp_path / name, mediciones=rows))
        return run_grouping(store, Store(spark, str(tmp_path / f"{name}-groups")))

    before = build_groups("before", [{"peso": 1.0}] * 4)
    after = build_groups(
        "after", [{"peso": 1.0}, {"peso": 1.0 + 1e-12}, {"peso": 2.0}, {"talla": 1.0}]
    )
    diff_df = diff_groups(before, after).select("centro_id", "outcome")
    assert_same_rows(diff_df, [("2", "changed"), ("3", "changed")])
    assert any("old_hash" in schema for schema in moved)
    assert not any("talla" in schema for schema in moved)


def test_partitioned_write_shuffles_detail_arrays_only_once(spark, tmp_path, writes):
    rows = [
        make_measurement(str(n), str(n % 7), centro_id=str(n % 90)) for n in range(300)
    ]
    store = read_store(spark, write_tables(tmp_path / "store", mediciones=rows))
    with session_settings(spark, {PARTITION_SETTING: "8000"}):
        partitioned = run_grouping(store, Store(spark, str(tmp_path / "parted")))
    (plan,) = get_write_plans(writes, AGRUPADAS.name)
    assert (
        sum(
            "talla" in schema
            for schema in iter_sort_and_shuffle_schemas(plan, ["Exchange"])
        )
        == 1
    )
    assert (
        1
        < len(partitioned.folders[AGRUPADAS.name])
        > len(read_groups(partitioned).inputFiles()) / MAX_FILES
    )
    assert_same_rows(
        read_groups(partitioned),
        read_groups(run_grouping(store, Store(spark, str(tmp_path / "whole")))),
    )


@pytest.fixture
def seven_tasks(spark, landed_dir, monkeypatch) -> None:
    """Set ``TASK_BYTES`` so the landed rows need seven tasks, exceeding the session's shuffle partition count."""
    input_bytes = sizing.scanned_bytes(read_landing(spark, landed_dir).rows)
    monkeypatch.setattr(sizing, "TASK_BYTES", input_bytes // 7, raising=False)


def shuffle_partition_counts(plans: list) -> set[int]:
    return {
        int(n)
        for plan in plans
        for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\),", plan.toString())
    }


def test_load_merge_scales_shuffle_partitions_with_input_size(
    spark, landed_dir, seven_tasks, writes
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        original_conf = spark.conf.getAll
        QUERIES["load_batches"](spark, landed_dir)
        assert spark.conf.getAll == original_conf
    assert shuffle_partition_counts(get_write_plans(writes, "mediciones/")) == {7}


def test_staged_and_quarantined_visits_use_zstd_compression(
    spark, landed_dir, tmp_path
):
    QUERIES["bootstrap_store"](spark, landed_dir, str(tmp_path))
    for df in (
        stage_visits(*read_validated(spark, landed_dir)),
        read_store(spark, str(tmp_path)).read(CUARENTENA),
    ):
        assert {path.split(".")[-2] for path in df.inputFiles()} == {"zstd"}


def test_changed_keys_are_not_broadcast_above_size_threshold(spark):
    target_df = materialize(
        spark.range(3000).selectExpr("string(id) AS _id", "1 AS peso")
    )
    changes_df = materialize(
        spark.range(2000, 5000).selectExpr(
            "string(id) AS _id", "2 AS peso", "false AS _removed"
        )
    )
    with session_settings(spark, {SMALL_TABLE_SETTING: "1000"}):
        merged_df = merge_changes(target_df, changes_df, MEDICIONES, 1, 1).select(
            "_id", "peso"
        )
    assert not re.search("BroadcastHashJoin.*LeftAnti", physical_plan(merged_df))
    assert_same_rows(merged_df, [(str(n), 1 if n < 2000 else 2) for n in range(5000)])


def test_deduplication_scales_shuffle_partitions_with_input_size(
    spark, landed_dir, seven_tasks, writes
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        original_conf = spark.conf.getAll
        visits_df = QUERIES["clean_visits"](spark, landed_dir)
        assert spark.conf.getAll == original_conf
    assert min(shuffle_partition_counts(get_write_plans(writes, "marks-"))) >= 7
    assert_same_rows(visits_df.select("fila"), [(3,), (4,)])


def sorts_before_aggregating(plan) -> bool:
    """Return whether a sort is closer to the plan's first scan than any hash aggregate."""
    above_scan = plan.toString().partition("FileScan")[0]
    return above_scan.rfind("Sort ") > above_scan.rfind("HashAggregate")


@pytest.fixture(scope="module")
def respelled_dir(tmp_path_factory) -> str:
    spellings = [
        (1, 2**62, "C"),
        (2, 2, "A"),
        (2, 3, "B"),
        (2, 4, "A"),
        (2, 2**53, "C"),
        (2, 2**53 + 1, "B"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("respelled"),
        archivos=[make_file(1, "a.xlsx"), make_file(2, "b.xlsx")],
        atenciones=[
            make_visit(f, n, pcte_ide=str(n), ent_des_parr=name, ent_nom=name)
            for f, n, name in spellings
        ],
    )


def test_geography_upsert_keeps_latest_name_without_sorting_visits(
    spark, respelled_dir, writes
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        geography_df = QUERIES["upsert_geography"](spark, respelled_dir)
    assert_same_rows(
        geography_df.filter("tabla = 'parroquias'").select("nombre"), [("B",)]
    )
    assert not any(map(sorts_before_aggregating, get_write_plans(writes, "winners-")))


def test_resumed_load_scales_shuffle_partitions_in_both_runs(
    spark, respelled_dir, seven_tasks, writes
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        report_df = QUERIES["resume_interrupted_load"](spark, respelled_dir)
    assert_same_rows(
        report_df.select("archivo_id", "inserted", "run_number"), [(1, 1, 1), (2, 5, 2)]
    )
    assert (
        min(
            shuffle_partition_counts(
                get_write_plans(writes, "marks-") + get_write_plans(writes, "ninos/")
            )
        )
        >= 7
    )
    assert not any(map(sorts_before_aggregating, get_write_plans(writes, "winners-")))


def test_centre_upsert_keeps_first_row_of_last_file_without_sorting(
    spark, respelled_dir, tmp_path, writes
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        QUERIES["upsert_centres"](spark, respelled_dir, str(tmp_path))
    centres_df = read_store(spark, str(tmp_path)).read(CENTROS_SALUD, lineage=True)
    assert_same_rows(
        centres_df.select("nombre", "archivo_id", "ruta", "fila"),
        [("A", 2, "b.xlsx", 2)],
    )
    assert not any(map(sorts_before_aggregating, get_write_plans(writes, "winners-")))


def iter_scan_task_bytes(df) -> Iterator[int]:
    """Yield the bytes each Parquet scan task would read under the current session settings."""
    leaves = df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            yield from (
                sum(split.length() for split in task.files())
                for task in leaf.inputRDD().partitions()
            )


@pytest.fixture
def task_sizes(monkeypatch) -> list[tuple[str, int]]:
    """Record each write's maximum task input in bytes, from file scans or the advisory shuffle partition size."""
    recorded_sizes = []

    def make_spy(original_write):
        def write(writer, path, *args, **options):
            advisory_size = writer._df.sparkSession.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
            recorded_sizes.append(
                (
                    path,
                    max(
                        [
                            int(advisory_size.rstrip("b")),
                            *iter_scan_task_bytes(writer._df),
                        ]
                    ),
                )
            )
            original_write(writer, path, *args, **options)

        return write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return recorded_sizes


@pytest.mark.parametrize("name", ["resume_interrupted_load", "withdraw_batches"])
def test_staging_and_merge_respect_task_size_limit(
    spark, respelled_dir, seven_tasks, task_sizes, writes, name
):
    with session_settings(spark, MANY_ROWS_SETTINGS):
        original_conf = spark.conf.getAll
        QUERIES[name](spark, respelled_dir)
        assert spark.conf.getAll == original_conf
    for label in ("visits-", "winners-", "mediciones/", "ninos/"):
        assert (
            max(size for path, size in task_sizes if f"/{label}" in path)
            <= sizing.TASK_BYTES
        )
    assert min(shuffle_partition_counts(get_write_plans(writes, "mediciones/"))) >= 7


def test_only_files_with_duplicate_row_numbers_are_sorted(spark, tmp_path, monkeypatch):
    rows = [
        (1, 2, "101", "A"),
        (1, 2, "101", "A"),
        (2, 2, "101", "B"),
        (2, 3, "102", "C"),
        (2, 4, "101", "D"),
    ]
    data_dir = write_tables(
        tmp_path,
        archivos=[make_file(1, "a.xlsx"), make_file(2, "b.xlsx")],
        atenciones=[
            make_visit(f, n, pcte_ide=child_id, ent_id=str(f), ent_nom=name)
            for f, n, child_id, name in rows
        ],
    )
    sorted_rows = []
    original_keep_last = dedupe.keep_last

    def keep_last_spy(df, keys, order):
        sorted_rows.extend(df.select("archivo_id", "fila").collect())
        return original_keep_last(df, keys, order)

    monkeypatch.setattr(dedupe, "keep_last", keep_last_spy)
    with session_settings(spark, MANY_ROWS_SETTINGS):
        centres_df = QUERIES["upsert_centres"](spark, data_dir)
    assert_same_rows(centres_df.select("centro_id", "nombre"), [("1", "A"), ("2", "C")])
    assert sorted_rows == [(1, 2), (1, 2)]
