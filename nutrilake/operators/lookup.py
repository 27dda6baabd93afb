"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from nutrilake.operators.sizing import is_small

# Keys with at least this fraction of the rows are salted. There are at most 1 / HOT_KEY_FRACTION of them.
HOT_KEY_FRACTION = 0.002


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, and
    hot keys (including null) are salted by input partition ID to spread their rows across tasks.
    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. If ``df`` is streaming or expensive
    to compute, pass a representative DataFrame as ``typical`` to detect hot keys from it instead.
    """
    if is_small(lookup_df):
        return equi_join(df, broadcast(lookup_df), keys, how, null_safe)
    hot_hashes = _cached_hot_key_hashes(df if typical is None else typical, keys)
    if not hot_hashes:
        return equi_join(df, lookup_df, keys, how, null_safe)

    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    is_hot = f"{_key_hash_sql(keys)} IN ({', '.join(map(str, hot_hashes))})"
    salted = df.withColumn(
        "_salt", expr(f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)")
    )
    replicated = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    )
    return equi_join(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on shared key columns, keeping one copy of each. Null keys match if ``null_safe`` is set."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _cached_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hot key hashes, cached per query plan. Stale entries affect performance but never correctness."""
    if df.isStreaming or is_small(df):
        return []
    hashes = df.selectExpr(f"{_key_hash_sql(keys)} AS key_hash")
    cache_entry = _plan_cache_entry(hashes.semanticHash())
    if not cache_entry:
        cache_entry.append(find_hot_key_hashes(hashes))
    return cache_entry[0]


@lru_cache(maxsize=256)
def _plan_cache_entry(plan_hash: int) -> list[list[int]]:
    return []


def find_hot_key_hashes(hashes: DataFrame) -> list[int]:
    """Return the ``key_hash`` values that occur in at least ``HOT_KEY_FRACTION`` of the rows.

    Candidates come from a frequent-items sketch and are verified with an exact count.
    """
    candidates = hashes.freqItems(["key_hash"], HOT_KEY_FRACTION).first()[0]
    if not candidates:
        return []
    candidate_hash = expr(
        f"IF(key_hash IN ({', '.join(map(str, candidates))}), key_hash, NULL)"
    )
    counts = dict(hashes.groupBy(candidate_hash).count().collect())
    min_count = HOT_KEY_FRACTION * sum(counts.values())
    return sorted(value for value in candidates if counts.get(value, 0) >= min_count)
