"""Collapse each key's consecutive rows with the same state into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import range_partition_sorted
from nutrilake.operators.reshape import summarise
from nutrilake.operators.sizing import measured
from nutrilake.operators.skew import split_large_groups
from nutrilake.sources.scratch import materialize


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``state_cols`` within each key.

    The output contains ``key``, a 1-based ``run`` number, ``state_cols`` and ``n_rows``. ``start`` is the
    value of the first ``order_by`` column in the run's first row; ``next_start`` is the next run's ``start``.
    ``key`` must not be null. State comparisons are null-safe.
    """
    regular_df, skewed_df = split_large_groups(
        df.select(key, *order_by, struct(*state_cols).alias("_state")), [key]
    )
    runs_df = _runs_within_partitions(regular_df, [key], order_by).withColumn(
        "next_start", expr(f"lead(start) OVER (PARTITION BY {key} ORDER BY run)")
    )
    if skewed_df is not None:
        runs_df = runs_df.unionByName(_runs_across_partitions(skewed_df, key, order_by))
    return runs_df.select(key, "run", "_state.*", "n_rows", "start", "next_start")


def _runs_within_partitions(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window_sql = (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )
    flagged_df = df.withColumn(
        "opens", expr(f"_state IS DISTINCT FROM lag(_state) {window_sql}")
    )
    numbered_df = flagged_df.withColumn("run", expr(f"count_if(opens) {window_sql}"))
    return summarise(
        numbered_df,
        [*partition_by, "run", "_state"],
        n_rows="count(*)",
        start=f"min({order_by[0]})",
    )


def _runs_across_partitions(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute runs for skewed keys per range partition, then merge runs that span partition boundaries."""
    partial_runs_df = materialize(
        _runs_within_partitions(
            range_partition_sorted(df, [key, *order_by]), [key, "_slice"], order_by
        ),
        "pieces",
    )
    partition_stats_df = summarise(
        partial_runs_df,
        [key, "_slice"],
        runs="count(*)",
        opening="min_by(_state, run)",
        closing="max_by(_state, run)",
    )
    window_sql = f"OVER (PARTITION BY {key} ORDER BY _slice)"
    offsets_df = partition_stats_df.withColumn(
        "continued", expr(f"int(opening <=> lag(closing) {window_sql})")
    ).selectExpr(
        key, "_slice", f"sum(runs - continued) {window_sql} - runs AS earlier_runs"
    )
    renumbered_df = lookup_join(
        partial_runs_df, measured(offsets_df, "offsets"), [key, "_slice"]
    ).withColumn("run", expr("run + earlier_runs"))
    runs_df = materialize(
        summarise(
            renumbered_df,
            [key, "run", "_state"],
            n_rows="sum(n_rows)",
            start="min(start)",
        ),
        "runs",
    )
    return runs_df.join(
        runs_df.selectExpr(key, "run - 1 AS run", "start AS next_start"),
        [key, "run"],
        "left",
    )
