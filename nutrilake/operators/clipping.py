"""Iterative sigma clipping per group, repeated until a pass removes no rows.

Each group produces a list of clipping bounds (``cuts``): the mean and maximum deviation for each
pass. Every row can then be labeled independently with the first pass whose bounds it exceeds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.operators.sizing import measured
from nutrilake.sources.scratch import materialize

SIGMAS = 3
# Prevents floating-point error from clipping values in groups with near-zero variance.
CLIP_TOLERANCE = 1e-9
# Groups with at most this many distinct values are processed in a single task, using their histogram.
MAX_LOCAL_VALUES = 200_000

_BOUNDS_SCHEMA = "array<struct<mean: double, reach: double>>"


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    max_local_values: int = MAX_LOCAL_VALUES,
) -> DataFrame:
    """Add the int column ``output_col`` with the 1-based pass that clips the row, or null if it is retained.

    Each pass clips all rows more than ``SIGMAS`` sample standard deviations from the mean of
    their group's remaining rows. ``key_col`` and ``value_col`` must not contain nulls.
    """
    samples = df.selectExpr(f"{key_col} AS key", f"{value_col} AS value")
    histogram = materialize(
        summarise(samples, ["key", "value"], weight="count(*)"), "histogram"
    )
    high_cardinality_keys = measured(
        histogram.groupBy("key")
        .count()
        .where(f"count > {max_local_values}")
        .select("key"),
        "varied",
    )
    local_bounds = (
        lookup_join(histogram, high_cardinality_keys, ["key"], "left_anti")
        .groupBy("key")
        .applyInPandas(
            _bounds_from_histogram,
            f"key {dict(samples.dtypes)['key']}, cuts {_BOUNDS_SCHEMA}",
        )
    )
    bounds = measured(
        union_all(
            [local_bounds, *_compute_bounds_distributed(samples, high_cardinality_keys)]
        ),
        "cuts",
    )
    with_bounds = lookup_join(df, bounds.withColumnRenamed("key", key_col), [key_col])
    return with_bounds.withColumn(
        output_col, expr(_first_clipping_pass(value_col))
    ).drop("cuts")


def _first_clipping_pass(value_col: str) -> str:
    return f"int(nullif(array_position(transform(cuts, cut -> abs({value_col} - cut.mean) > cut.reach), true), 0))"


def _bounds_from_histogram(histogram: pd.DataFrame) -> pd.DataFrame:
    values = histogram["value"].to_numpy()
    weights = histogram["weight"].to_numpy()
    bounds = []
    while (num_samples := weights.sum()) > 1:
        mean = np.average(values, weights=weights)
        threshold = (
            SIGMAS * np.sqrt((weights * (values - mean) ** 2).sum() / (num_samples - 1))
            + CLIP_TOLERANCE
        )
        is_outlier = np.abs(values - mean) > threshold
        if not is_outlier.any():
            break
        bounds.append({"mean": mean, "reach": threshold})
        values = values[~is_outlier]
        weights = weights[~is_outlier]
    return pd.DataFrame({"key": histogram["key"].iloc[:1], "cuts": [bounds]})


def _compute_bounds_distributed(samples: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Compute bounds for groups with too many distinct values for one task, with a distributed aggregation per pass."""
    active = keys.selectExpr("key", f"CAST(array() AS {_BOUNDS_SCHEMA}) AS cuts")
    converged = []
    while not active.isEmpty():
        remaining = lookup_join(samples, active, ["key"], "inner").where(
            f"{_first_clipping_pass('value')} IS NULL"
        )
        stats = summarise(
            remaining,
            ["key"],
            cut=f"struct(avg(value) AS mean, {SIGMAS} * stddev_samp(value) + {CLIP_TOLERANCE} AS reach)",
            farthest="greatest(max(value) - avg(value), avg(value) - min(value))",
        )
        current_pass = active.join(stats, "key").selectExpr(
            "*", "(farthest > cut.reach) IS TRUE AS trims"
        )
        state = materialize(current_pass, "cuts")
        converged.append(state.where("NOT trims").select("key", "cuts"))
        active = state.where("trims").selectExpr(
            "key", "array_append(cuts, cut) AS cuts"
        )
    return converged
