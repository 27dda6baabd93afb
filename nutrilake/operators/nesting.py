"""Collect groups into sorted lists, optionally paginated so that no task has to hold an entire skewed group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import number_rows_by_key
from nutrilake.operators.reshape import summarise, with_key_hash
from nutrilake.operators.sizing import measured
from nutrilake.operators.skew import split_groups_above
from nutrilake.sources.scratch import materialize


def nest_unpaginated(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    distinct_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collect each group's ``fields`` into a sorted list of structs in one shuffle. Each list must fit in a row.

    Returns ``keys``, ``entries``, ``n_entries`` and ``n_distinct``, the number of distinct non-null values
    of the field ``distinct_col``. Null is a valid key. If ``num_partitions`` is set, each group is built
    in partition ``pmod(xxhash64(keys), num_partitions)``.
    """
    return _collect_sorted_lists(df, keys, fields, num_partitions).selectExpr(
        "*",
        "bigint(size(entries)) AS n_entries",
        f"bigint(size(array_except(entries.{distinct_col}, array(NULL)))) AS n_distinct",
    )


def nest_paginated(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    distinct_col: str,
    page_size: int,
) -> DataFrame:
    """Like ``nest_unpaginated``, but with up to ``page_size`` entries per row, a 1-based ``page`` and total ``pages``.

    No entries are dropped: concatenating a group's pages in order gives its full list. Group sizes
    are computed from the key columns alone, and only multi-page groups are materialized.
    """
    small_groups, large_groups = split_groups_above(
        df.select(*keys, *fields), keys, page_size
    )
    nested = nest_unpaginated(small_groups, keys, fields, distinct_col)
    pages = nested.selectExpr(
        *keys, "entries", "1L AS page", "1L AS pages", "n_entries", "n_distinct"
    )
    if large_groups is None:
        return pages
    return pages.unionByName(
        _paginate_large_groups(
            materialize(large_groups, "entries"), keys, fields, distinct_col, page_size
        )
    )


def _collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition, then collect a sorted list per group. Map-side aggregation would not reduce the shuffle size."""
    if num_partitions is None:
        shuffled = with_key_hash(df, keys).repartition("_key_hash")
        prefix_cols = ["_key_hash"]
    else:
        with_partition_id = df.withColumn(
            "_task", pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
        )
        shuffled = with_key_hash(
            with_partition_id.repartitionById(num_partitions, "_task"), keys
        )
        prefix_cols = ["_key_hash", "_task"]
    entries_sql = f"sort_array(collect_list(struct({', '.join(fields)})))"
    return summarise(shuffled, [*prefix_cols, *keys], entries=entries_sql).drop(
        *prefix_cols
    )


def _paginate_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    distinct_col: str,
    page_size: int,
) -> DataFrame:
    totals = summarise(
        df,
        keys,
        pages=f"(count(*) - 1) DIV {page_size} + 1",
        n_entries="count(*)",
        n_distinct=f"count(DISTINCT {distinct_col})",
    )
    numbered = number_rows_by_key(df, keys, fields, "_position")
    paged = numbered.withColumn("page", expr(f"(_position - 1) DIV {page_size} + 1"))
    return lookup_join(
        _collect_sorted_lists(paged, [*keys, "page"], fields),
        measured(totals, "totals"),
        keys,
        null_safe=True,
    )
