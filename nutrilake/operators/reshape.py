"""Shared helpers for reshaping and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarise(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one named SQL aggregate per keyword."""
    return rows.groupBy(*keys).agg(*_alias_expressions(aggregates))


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_key_hash`` for use as the leading key of a window or sort-based aggregation.

    Sorting on a uniformly distributed hash is much cheaper than sorting on strings with common prefixes.
    """
    return rows.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _key_hash")


def summarise_grouping_sets(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    grouping_sets: Mapping[str | int, Sequence[str]],
    **aggregates: str,
) -> DataFrame:
    """Aggregate by ``keys`` plus each grouping set in a single pass.

    The first column, ``label_col``, identifies each row's grouping set; columns outside that set are null.
    """
    grouping_cols = list(
        dict.fromkeys(
            column for columns in grouping_sets.values() for column in columns
        )
    )
    when_clauses = []
    for name, columns in grouping_sets.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(grouping_cols))
            if column not in columns
        )
        when_clauses.append(f"WHEN {grouping_id} THEN {name!r}")
    agg_exprs = {
        label_col: f"CASE grouping_id() {' '.join(when_clauses)} END"
    } | aggregates
    grouped = rows.groupingSets(
        [[*keys, *columns] for columns in grouping_sets.values()], *keys, *grouping_cols
    )
    return grouped.agg(*_alias_expressions(agg_exprs)).select(
        label_col, *keys, *grouping_cols, *aggregates
    )


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def unpivot_measures(
    wide_df: DataFrame, keys: Sequence[str], measures: Sequence[str], **statistics: str
) -> DataFrame:
    """Unpivot columns named ``<measure>_<suffix>`` into one row per ``measure``.

    Each keyword maps an output column name to the suffix of its source columns.
    """
    structs = []
    for measure in measures:
        fields = ", ".join(
            f"{measure}_{suffix} AS {name}" for name, suffix in statistics.items()
        )
        structs.append(f"struct('{measure}' AS measure, {fields})")
    return wide_df.selectExpr(*keys, f"inline(array({', '.join(structs)}))")


def prevent_inlining(column: Column) -> Column:
    """Prevent an expensive ``withColumn`` expression from being inlined into downstream filters.

    Otherwise Catalyst copies the expression into each filter and evaluates its regular expressions
    once per reference. Wrapping it in a generator blocks predicate pushdown.
    """
    return explode(array(column))
