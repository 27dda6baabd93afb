"""Prefilter a large table against a set of keys without shuffling it, using a single-hash Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nutrilake.operators.reshape import summarise

# Bitmap size in 64-bit words. This bounds the broadcast size regardless of the number of keys.
BITMAP_WORDS = 1 << 21


class BitmapSplit(NamedTuple):
    """Rows that may match a lookup key (``possible``) and rows that definitely do not (``impossible``)."""

    possible: DataFrame
    impossible: DataFrame


def split_by_key_bitmap(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> BitmapSplit:
    """Split rows by whether their ``keys`` may be in ``wanted``. The false positive rate is about 1/14 at 10M keys."""
    key_hash = f"xxhash64('sieve', {', '.join(keys)})"
    word_index = f"({key_hash} >> 6) & {BITMAP_WORDS - 1}"
    bit_mask = f"1L << int({key_hash} & 63)"
    bitmap_df = summarise(
        wanted.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bit"),
        ["_word"],
        _bits="bit_or(_bit)",
    )
    joined_df = df.join(broadcast(bitmap_df), expr(f"_word = ({word_index})"), "left")
    might_match = expr(f"(coalesce(_bits, 0) & ({bit_mask})) != 0")
    return BitmapSplit(
        *(
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )
    )
