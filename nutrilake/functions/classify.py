"""Column expressions for age bands, malnutrition levels and their surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    element_at,
    floor,
    lit,
    months_between,
    nullifzero,
    substring,
    upper,
    when,
)

# (inclusive upper bound in months, label) for each age band. Older children fall into OLDEST_BAND.
AGE_BANDS = (
    (12, "0-12 meses"),
    (24, "13-24 meses"),
    (36, "25-36 meses"),
    (60, "37-60 meses"),
)
OLDEST_BAND = "Mayor a 60 meses"

# Malnutrition levels in descending order of severity, keyed by the names used in reports.
LEVELS = {"severe": "SEVERA", "moderate": "MODERADA", "mild": "LEVE"}
LEVEL_IDS = {"severe": "00SEV", "moderate": "00MOD", "mild": "00LEV"}
UNSPECIFIED_LEVEL = "NO ESPECIFICADA"

# Placeholder for a missing nutrition category.
UNKNOWN_CATEGORY = "DESCONOCIDO"


def first_matching_label(
    rules: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true."""
    (label, condition), *remaining_rules = rules.items()
    result = when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def keyword_category(text: Column, keywords: Sequence[str], otherwise: str) -> Column:
    """Return the first of ``keywords`` that is a substring of the text, ignoring word boundaries."""
    return first_matching_label(
        {keyword: text.contains(keyword) for keyword in keywords}, otherwise
    )


def malnutrition_level(diagnosis: Column) -> Column:
    """Return the most severe level mentioned in a cleaned diagnosis."""
    return keyword_category(diagnosis, list(LEVELS.values()), UNSPECIFIED_LEVEL)


def severity_rank(level: Column) -> Column:
    """Rank a level from 1 (severe) to 3 (mild), or return null if it is unspecified."""
    return nullifzero(array_position(lit(list(LEVELS.values())), level)).cast("int")


def level_from_rank(rank: Column) -> Column:
    """Map a ``severity_rank`` back to its level."""
    return element_at(lit(list(LEVELS.values())), rank)


def age_band(months: Column, missing: str | None = None) -> Column:
    """Return the band for an age in months (upper bound inclusive), or ``missing`` for a null age."""
    rules = {label: months <= upper_bound for upper_bound, label in AGE_BANDS}
    return first_matching_label(rules | {OLDEST_BAND: months.isNotNull()}, missing)


def grouping_band(months: Column) -> Column:
    """Return the age band used to group measurements. Null ages fall into the oldest band."""
    return age_band(months, missing=OLDEST_BAND)


def symbol(label: Column) -> Column:
    """Abbreviate a band or level to its first three characters in upper case."""
    return upper(substring(label, 1, 3))


def surrogate_id(label: Column) -> Column:
    """Return the surrogate id of a band or level, such as '0013-' or '00SEV'."""
    return concat(lit("00"), symbol(label))


def completed_months_between(start: Column, end: Column) -> Column:
    """Count completed months from ``start`` to ``end``. Month end to month end counts as a full month."""
    return floor(months_between(end, start))
