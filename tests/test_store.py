"""Tests for the versioned store and scratch storage."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from nutrilake.schemas import NINOS, Table
from nutrilake.sources import partitions
from nutrilake.sources.scratch import materialize, scratch_scope, get_scratch_root
from nutrilake.sources.store import Store
from tests.support import assert_same_rows, physical_plan

STOCK = Table(
    "stock",
    {"item": "string", "amount": "double"},
    key=("item",),
    lineage={"write_version": "bigint"},
)


def upsert(store: Store, amounts: dict, publish: bool = True):
    draft = store.draft()
    rows = [(item, amount, draft.version) for item, amount in amounts.items()]
    draft.upsert(
        STOCK,
        store.spark.createDataFrame(rows, f"{STOCK.schema}, write_version bigint"),
    )
    return draft.publish() if publish else draft


def test_upsert_overwrites_matching_keys_and_preserves_old_versions(
    any_spark, tmp_path
):
    store = Store(any_spark, str(tmp_path))
    upsert(store, {"a": 1.0, "b": 2.0, None: 3.0})
    upsert(store, {"b": None, "c": 4.0, None: 5.0})
    latest = upsert(store, {"c": float("nan")})
    assert_same_rows(
        latest.read(STOCK), [("a", 1.0), ("b", None), ("c", None), (None, 5.0)]
    )
    assert_same_rows(
        latest.written_since(STOCK, 1), [("b", None, 2), ("c", None, 3), (None, 5.0, 2)]
    )
    assert_same_rows(latest.written_since(STOCK, 3), [])
    assert_same_rows(
        store.snapshot(1).read(STOCK), [("a", 1.0), ("b", 2.0), (None, 3.0)]
    )


def make_stock_store(spark, store_dir, num_items: int) -> Store:
    store = Store(spark, str(store_dir))
    draft = store.draft()
    draft.replace(
        STOCK,
        materialize(
            spark.range(num_items).selectExpr(
                "string(id) item", "1D amount", "1L write_version"
            )
        ),
    )
    draft.publish()
    return store


def test_upsert_rewrites_only_affected_partition_and_read_needs_no_join_or_shuffle(
    large_spark, tmp_path
):
    store = make_stock_store(large_spark, tmp_path, 40_000)
    before = store.snapshot()
    after = upsert(store, {"7": 2.0})
    assert len(before.folders["stock"]) == len(after.folders["stock"]) >= 4
    assert len(set(after.folders["stock"]) - set(before.folders["stock"])) == 1
    assert not re.search("Join|Exchange", physical_plan(after.read(STOCK)))
    assert_same_rows(
        after.read(STOCK).groupBy("amount").count(), [(1.0, 39_999), (2.0, 1)]
    )


def test_read_near_prunes_most_unmatched_rows_when_keys_span_all_partitions(
    large_spark, tmp_path
):
    keys_df = large_spark.range(0, 40_000, 10).selectExpr("string(id) AS item")
    candidates_df = (
        make_stock_store(large_spark, tmp_path, 40_000)
        .snapshot()
        .read_near(STOCK, keys_df)
    )
    assert "SortMergeJoin" not in physical_plan(candidates_df)
    assert (
        candidates_df.join(keys_df, "item").count()
        == 4000
        <= candidates_df.count()
        < 4040
    )


def test_growing_table_is_repartitioned_and_compacted(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_FILES", 0)
    store = make_stock_store(large_spark, tmp_path, 1)
    batches = [dict.fromkeys(map(str, range(30_000)), 2.0), {"a": 3.0}]
    partition_counts = [upsert(store, batch).counts["stock"] for batch in batches]
    latest = upsert(store, dict.fromkeys(map(str, range(100)), 4.0))
    assert (
        partition_counts[0]
        == 1
        < partition_counts[1]
        == len(latest.read(STOCK).inputFiles())
    )
    assert_same_rows(
        latest.read(STOCK).groupBy("amount").count(),
        [(2.0, 29_900), (3.0, 1), (4.0, 100)],
    )


def test_upsert_deletes_removed_keys_unless_reinserted(any_spark, tmp_path):
    draft = make_stock_store(any_spark, tmp_path, 3).draft()
    reinserted_df = any_spark.sql(
        "SELECT '1' AS item, 5D AS amount, 2L AS write_version"
    )
    draft.upsert(
        STOCK,
        reinserted_df,
        removed=any_spark.range(2).selectExpr("string(id) AS item"),
    )
    assert_same_rows(draft.read(STOCK), [("1", 5.0), ("2", 1.0)])


def test_writes_are_invisible_until_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert(store, {"a": 1.0})
    draft = upsert(store, {"a": 2.0}, publish=False)
    assert_same_rows(draft.read(STOCK), [("a", 2.0)])
    assert_same_rows(store.snapshot().read(STOCK), [("a", 1.0)])


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stale_draft = upsert(store, {"a": 1.0}, publish=False)
    upsert(store, {"a": 2.0})
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert_same_rows(store.snapshot().read(STOCK), [("a", 2.0)])


def test_store_branches_from_base_without_modifying_it(large_spark, tmp_path):
    base = Store(large_spark, str(tmp_path / "base"))
    upsert(base, {"a": 1.0, "b": 2.0})
    branch = upsert(
        Store(large_spark, str(tmp_path / "branch"), base=base.root), {"b": 3.0}
    )
    assert_same_rows(branch.read(STOCK, lineage=True), [("a", 1.0, 1), ("b", 3.0, 2)])
    assert_same_rows(branch.written_since(STOCK, 1), [("b", 3.0, 2)])
    assert_same_rows(base.snapshot().read(STOCK), [("a", 1.0), ("b", 2.0)])


def test_missing_base_table_or_version_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path), base=str(tmp_path / "absent")).snapshot()
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).snapshot().read(NINOS)
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).snapshot(7)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_file.exists()
    assert unscoped_file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
