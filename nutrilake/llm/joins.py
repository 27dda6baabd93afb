"""Staging and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from nutrilake.llm.words import TEXT_BATCH_SETTINGS
from nutrilake.operators.reshape import union_all
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.operators.sizing import is_small
from nutrilake.session import session_settings
from nutrilake.sources.scratch import new_scratch_path, scratch_scope, write_table

# Keys that account for more than 1 / HEAVY_KEYS of the rows are broadcast, which caps the broadcast at this many keys.
HEAVY_KEYS = 50_000

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **TEXT_BATCH_SETTINGS,
}


def doc_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key; keys sort by id, nulls last."""
    return expr(
        "struct(doc_id IS NULL AS nameless, doc_id, hash(text) AS text_hash)"
    ).alias("doc_key")


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the rows in shared scratch storage and clean up the upstream shuffle files."""
    return _write(rows, new_scratch_path(rows.sparkSession, label))


def stage_compacted(rows: DataFrame, label: str) -> DataFrame:
    """Rebalance and stage a result that is much smaller than its source, to avoid writing one small file per task."""
    return staged(rows.hint("rebalance"), label)


def stage_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(compute(), path)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _STAGING_SETTINGS):
        return write_table(rows, path)


def join_uniform_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a uniformly distributed key, broadcasting ``lookup_df`` if it is small enough."""
    return rows.join(
        broadcast(lookup_df) if is_small(lookup_df) else lookup_df, key, how
    )


def join_texts(rows: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join text rows on ``doc_key`` to a staged ``lookup_df`` that covers a subset of them.

    If the lookup table is too large to broadcast, a bitmap of its keys keeps most unmatched rows out of the shuffle.
    ``how`` is 'inner', 'left_semi', 'left' or 'left_anti'. In the bitmap case, the last two scan ``rows`` twice.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), "doc_key", how)
    candidates_df, unmatched_df = split_by_key_bitmap(rows, lookup_df, ["doc_key"])
    joined_df = candidates_df.join(lookup_df, "doc_key", how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_all([joined_df, unmatched_df])
    )


def join_skewed_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join to a staged ``lookup_df`` with one row per key, where ``count_col`` is the key's frequency in ``rows``.

    Hot keys use a broadcast join and their rows are never shuffled, so no single key can overload a task.
    """
    total_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    hot_keys_df = broadcast(lookup_df.filter(col(count_col) > total_rows // HEAVY_KEYS))
    return rows.join(hot_keys_df, key).unionByName(
        rows.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    )


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` plus the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``doc_key``, preserving all columns."""
    keys_df = staged(excluded_df.select("doc_key").distinct(), "unwanted")
    return join_texts(wrap_with_doc_key(docs), keys_df, "left_anti").select("row.*")
