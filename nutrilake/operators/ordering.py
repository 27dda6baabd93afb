"""Assign ordered row numbers without sorting an entire table or a skewed key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, spark_partition_id

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise
from nutrilake.operators.sizing import measured
from nutrilake.operators.skew import split_large_groups
from nutrilake.sources.scratch import materialize

Order = Sequence[str | Column]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def range_partition_sorted(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_slice``) and 0-based index within it (``_serial``).

    The result is materialized because range boundaries are sampled and vary between executions.
    """
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _serial"
        )
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number as the bigint column ``output_col``. The result is materialized."""
    sorted_df = range_partition_sorted(df, order_by)
    return sorted_df.withColumn(
        output_col, col("_serial") + _partition_start_number(sorted_df)
    ).drop("_slice", "_serial")


def _partition_start_number(sorted_df: DataFrame) -> Column:
    """Return the first row number of each row's partition. Collects one count per partition to the driver."""
    if len(sorted_df.inputFiles()) <= 1:
        return lit(1)
    row_counts = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts))), initial=1
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def number_rows_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key as the bigint column ``output_col``."""
    regular_df, skewed_df = split_large_groups(df, keys)
    numbered_df = regular_df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint"),
    )
    if skewed_df is None:
        return numbered_df
    # Break ties by input partition ID so that many identical rows can still span multiple range partitions.
    global_df = number_rows(
        skewed_df.withColumn("_origin", spark_partition_id()),
        [*keys, *order_by, "_origin"],
        output_col,
    )
    offsets_df = measured(
        summarise(global_df, keys, _start=f"min({output_col})"), "starts"
    )
    per_key_df = lookup_join(global_df, offsets_df, keys, null_safe=True).withColumn(
        output_col, expr(f"{output_col} - _start + 1")
    )
    return numbered_df.unionByName(per_key_df.drop("_origin", "_start"))


def top_n(
    df: DataFrame, n: int, order_by: Order, output_col: str = "posicion"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based int rank as the first column.

    The unpartitioned window is safe because it runs after the limit.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(output_col), "*")
