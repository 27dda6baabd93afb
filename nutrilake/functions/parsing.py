"""Lenient parsers for text cells. Unparseable values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, regexp_replace, rint, substring, when

# ASCII digits with optional sign, decimal point, exponent and surrounding ASCII whitespace.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
# yyyy-MM-dd from year 0001, optionally followed by HH:mm:ss.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# The '.0' suffix that spreadsheets append when they treat a code as a decimal number.
DECIMAL_SUFFIX_PATTERN = r"\.0+\z"
# Spreadsheets keep 15 significant digits, so larger ids have lost precision.
MAX_ID = 1e15
# Every double of at least this magnitude is an integer.
MIN_INTEGRAL_DOUBLE = 2.0**52


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def has_fraction(number: Column) -> Column:
    return rint(number) != number


def round_down(number: Column) -> Column:
    """Return the floor as a double. Unlike ``floor``, this also works outside the bigint range."""
    return when(
        F.abs(number) < MIN_INTEGRAL_DOUBLE, floor(number).cast("double")
    ).otherwise(number)


def parse_number(cell: Column) -> Column:
    """Parse a finite double: ' 12 ', '.5' and '1E3' are valid; '12,5', '9 kg' and 'nan' become null."""
    number = cell.try_cast("double")
    return when(cell.rlike(NUMBER_PATTERN) & is_finite(number), number)


def parse_integer_id(cell: Column) -> Column:
    """Normalise an integer id to a canonical string: '0042', ' 42 ' and '42.0' all become '42'."""
    number = cell.try_cast("double")
    is_valid_id = (
        cell.rlike(NUMBER_PATTERN) & (F.abs(number) < MAX_ID) & (number % 1 == 0)
    )
    return when(is_valid_id, number.cast("bigint").cast("string"))


def parse_code(cell: Column) -> Column:
    """Strip a trailing '.0', '.00', etc. from a code, preserving whitespace and leading zeros."""
    return when(
        cell.contains(".0"), regexp_replace(cell, DECIMAL_SUFFIX_PATTERN, "")
    ).otherwise(cell)


def parse_date(cell: Column) -> Column:
    """Parse a valid ISO date or timestamp as a date. Day-first dates are ambiguous and become null."""
    return when(cell.rlike(DATE_PATTERN), substring(cell, 1, 10).try_cast("date"))
