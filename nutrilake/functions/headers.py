"""Column expressions for file headers stored as arrays of cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    lit,
    sort_array,
    split,
    transform,
)

from nutrilake.functions.text import strip
from nutrilake.schemas import REQUIRED_HEADERS


def name_array(names: Sequence[str]) -> Column:
    """Build a constant array of column names."""
    return split(lit(",".join(names)), ",")


def header_names(header: Column) -> Column:
    """Extract column names from a header, dropping null cells and trimming whitespace."""
    return transform(array_compact(header), strip)


def duplicate_names(names: Column) -> Column:
    """Return the duplicated column names, sorted."""
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return sort_array(array_distinct(duplicates))


def missing_names(names: Column) -> Column:
    """Return the missing required column names, sorted."""
    return array_except(name_array(sorted(REQUIRED_HEADERS)), names)
