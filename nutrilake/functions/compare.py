"""Null-safe comparison and row content hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, struct, to_json

TOLERANCE = 1e-9


def null_safe_equals(old: Column, new: Column, data_type: str) -> Column:
    """Test null-safe equality, allowing doubles to differ by up to ``TOLERANCE``. Never returns null."""
    is_equal = old.eqNullSafe(new)
    if data_type != "double":
        return is_equal
    return is_equal | (F.abs(old - new) <= TOLERANCE).eqNullSafe(True)


def row_digest(*columns: str) -> Column:
    """Return the columns' SHA-256 hex digest. Null, '' and values shifted between columns all hash differently."""
    return sha2(to_json(struct(*columns)), 256)


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum. Collisions are possible but very unlikely."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return expr(f"sum(xxhash64({hash_args})::decimal(20, 0))")
