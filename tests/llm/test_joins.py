"""Test the join helpers shared by the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from nutrilake.llm import joins
from nutrilake.llm.joins import (
    stage_compacted,
    doc_key,
    join_skewed_keys,
    join_texts,
    staged,
)
from tests.llm.corpus import make_parquet_df
from tests.support import assert_same_rows


def test_skew_join_does_not_shuffle_hot_key_rows(large_spark, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEYS", 10)
    skewed_df = large_spark.range(0, 24_000, numPartitions=12).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key"
    )
    counts_df = staged(skewed_df.groupBy("key").count().filter("key != 8"), "counts")
    joined_df = join_skewed_keys(skewed_df, counts_df, "key", "count")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 23_999
    assert max(partition_sizes) < 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_texts_matches_standard_join(any_spark, how):
    docs_df = make_parquet_df(
        any_spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (None, "a"),
            (None, None),
            (2, None),
            (3, ""),
            (4, "c"),
        ],
    )
    texts_df = docs_df.select(doc_key(), "text")
    for predicate in ("text = 'a' OR text IS NULL", "false"):
        notes_df = staged(
            docs_df.filter(predicate)
            .select(doc_key(), lit("noted").alias("note"))
            .distinct(),
            "notes",
        )
        joined_df = join_texts(texts_df, notes_df, how)
        expected_df = texts_df.join(notes_df, "doc_key", how)
        assert joined_df.columns == expected_df.columns
        assert_same_rows(joined_df, expected_df)


def test_join_texts_does_not_shuffle_unmatched_rows(large_spark):
    docs_df = large_spark.range(0, 3000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    excluded_keys_df = staged(
        docs_df.filter("doc_id < 100").select(doc_key()), "unwanted"
    )
    unmatched_df = join_texts(
        docs_df.select(doc_key(), "text"), excluded_keys_df, "left_anti"
    )
    assert [
        row["count"]
        for row in unmatched_df.groupBy(spark_partition_id()).count().collect()
    ] == [2900]


def test_compacts_small_partitions_into_one_file(spark):
    compacted_df = stage_compacted(spark.range(0, 100, numPartitions=20), "numbers")
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(compacted_df, zip(range(100)))
