"""Column expressions over texts for the operators that run without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WHITE_SPACE = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined into a lambda, it would be evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """The sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda so_far, number: so_far + number)


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))
