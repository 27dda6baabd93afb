"""Exact running distinct counts per group, tolerant of late and duplicate rows.

The state store holds one entry per group and value. It is populated by an aggregation, which unlike
``dropDuplicates`` combines duplicates before the shuffle. Late rows must never be dropped, so there
is no watermark and the unbounded state is kept on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nutrilake.operators.lookup import equi_join
from nutrilake.operators.reshape import summarise


class RunningCounts:
    """Running counts per group. ``distinct_exprs`` maps each counter name to the SQL expression it counts.

    Null values are not counted. ``rows`` optionally names a total row count column.
    """

    def __init__(
        self,
        keys: Sequence[str],
        distinct_exprs: dict[str, str],
        rows: str | None = None,
    ):
        self._keys = list(keys)
        self._distinct = distinct_exprs
        self._rows = [rows] if rows else []

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful aggregation. In update mode it emits each group and value seen in a micro-batch."""
        value_exprs = self._distinct | dict.fromkeys(self._rows, "''")
        stack_args = ", ".join(
            f"'{counter}', string({sql})" for counter, sql in value_exprs.items()
        )
        # In a stream, current_timestamp() is the checkpointed start time of the micro-batch, so it identifies it.
        unpivoted_df = stream_df.selectExpr(
            *self._keys,
            f"stack({len(value_exprs)}, {stack_args}) AS (counter, value)",
            "current_timestamp() AS batch_time",
        )
        return summarise(
            unpivoted_df.filter("value IS NOT NULL"),
            [*self._keys, "counter", "value"],
            n="count(*)",
            is_new="min(batch_time) = max(batch_time)",
        )

    def totals(self, batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Return updated counts for the groups in a ``track`` micro-batch, given the totals in ``previous_df``."""
        delta_aggs = {
            name: f"count_if(counter = '{name}' AND is_new)" for name in self._distinct
        }
        row_count_aggs = {
            name: f"max(n) FILTER (WHERE counter = '{name}')" for name in self._rows
        }
        previous_counts_df = previous_df.selectExpr(
            *self._keys, f"struct({', '.join(delta_aggs)}) AS earlier"
        )
        batch_counts_df = summarise(
            batch_df, self._keys, **delta_aggs, **row_count_aggs
        )
        joined_df = equi_join(
            batch_counts_df, previous_counts_df, self._keys, "left", null_safe=True
        )
        total_exprs = [
            f"{name} + coalesce(earlier.{name}, 0) AS {name}" for name in delta_aggs
        ]
        return joined_df.selectExpr(*self._keys, *total_exprs, *row_count_aggs)
