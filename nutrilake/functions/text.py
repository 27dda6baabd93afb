"""Unicode-aware text cleaning."""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, upper, when

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Removed during cleaning: the exact value NAN, which exports write for a missing cell, and any
# character that is not a letter, a number, whitespace or an underscore.
NOISE_PATTERN = r"[^\p{L}\p{N}\p{IsWhite_Space}_]|\ANAN\z"
# Fast path for already clean text: upper-case Spanish letters, digits and inner spaces. Most cells
# match, and this check is much cheaper than the Unicode classes above.
CLEAN_PATTERN = rf"\A(?! |NAN\z)[{ascii_uppercase}{digits}ÁÉÍÓÚÜÑªº ]*+(?<! )\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Trim and upper-case the text, then remove punctuation. Missing values become ''.

    Trimming runs first, so spaces enclosed by punctuation are preserved: '- x -' becomes ' X '.
    """
    cleaned = coalesce(regexp_replace(upper(strip(text)), NOISE_PATTERN, ""), lit(""))
    return when(text.rlike(CLEAN_PATTERN), text).otherwise(cleaned)
