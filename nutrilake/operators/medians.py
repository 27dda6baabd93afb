"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise
from nutrilake.operators.sizing import measured
from nutrilake.operators.skew import split_large_groups

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY. The bounds allow twice that.
SKETCH_ACCURACY = 50_000
MEDIAN_QUANTILE_BOUNDS = (0.5 - 2 / SKETCH_ACCURACY, 0.5 + 2 / SKETCH_ACCURACY)


def exact_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per key with ``<column>_median`` for each column, plus any named SQL ``aggregates``.

    Nulls are ignored, and the two middle values are averaged for even counts. Spark's ``median``
    holds every distinct value of a group in memory, so large groups are first clamped to bounds
    around the median, estimated with a quantile sketch. This preserves the median while keeping
    only about one in ten thousand distinct values in memory.
    """
    value_exprs = {column: column for column in columns}
    _, large_groups = split_large_groups(rows.select(*keys, *columns), keys)
    if large_groups is not None:
        sketches = {
            f"_{c}_bracket": f"percentile_approx({c}, array{MEDIAN_QUANTILE_BOUNDS}, {SKETCH_ACCURACY})"
            for c in columns
        }
        rows = lookup_join(
            rows,
            measured(summarise(large_groups, keys, **sketches), "brackets"),
            keys,
            null_safe=True,
        )
        value_exprs = {
            column: _clamp_sql(column, f"_{column}_bracket") for column in columns
        }
    medians = {
        f"{column}_median": f"median({expr})" for column, expr in value_exprs.items()
    }
    return summarise(rows, keys, **medians, **aggregates)


def _clamp_sql(value_col: str, bounds_col: str) -> str:
    low, high = f"{bounds_col}[0]", f"{bounds_col}[1]"
    return f"CASE WHEN {value_col} < {low} THEN {low} WHEN {value_col} > {high} THEN {high} ELSE {value_col} END"


def fill_with_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in ``columns`` with the exact median of the row's group. Keys must not be null."""
    medians = measured(exact_medians(rows, keys, columns), "medians")
    imputed = lookup_join(rows, medians, keys).withColumns(
        {c: coalesce(c, f"{c}_median") for c in columns}
    )
    return imputed.drop(*[f"{column}_median" for column in columns])
