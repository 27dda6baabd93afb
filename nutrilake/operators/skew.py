"""Handle data skew by isolating groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.sizing import is_small
from nutrilake.sources.scratch import materialize

LARGE_GROUP_SETTING = "spark.nutrilake.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 200_000

# Rows with regular keys, then rows with skewed keys (None if no key is skewed).
Split = tuple[DataFrame, DataFrame | None]


def split_groups_above(df: DataFrame, keys: Sequence[str], max_rows: int) -> Split:
    """Split off groups with more than ``max_rows`` rows. ``df`` should be cheap to scan repeatedly."""
    skewed_keys_df = materialize(
        df.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count"),
        "large-groups",
    )
    if skewed_keys_df.isEmpty():
        return df, None
    return (
        lookup_join(df, skewed_keys_df, keys, "left_anti", null_safe=True),
        lookup_join(df, skewed_keys_df, keys, "left_semi", null_safe=True),
    )


def split_large_groups(df: DataFrame, keys: Sequence[str]) -> Split:
    """Split off groups that are too large for a single task. Small inputs skip skew detection."""
    if is_small(df):
        return df, None
    max_rows = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    return split_groups_above(df, keys, max_rows)
