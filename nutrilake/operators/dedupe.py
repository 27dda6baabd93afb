"""Deduplicate by key, keeping one whole row according to an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise, with_key_hash
from nutrilake.operators.sizing import scaled_shuffle_partitions, limit_task_input_size
from nutrilake.sources.scratch import materialize

# Number of 64-bit words per block of the row number bitmap. Must be a power of two.
BLOCK_WORDS = 8
# Maximum number of bitmap blocks to broadcast, enough for about half a billion consecutive rows.
MAX_BROADCAST_BLOCKS = 1 << 20


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, preserving nulls in its other columns.

    Null keys compare equal. Spark rewrites the rank = 1 filter into a partial WindowGroupLimit
    before the shuffle, so a hot key shuffles only one row per input partition.
    """
    order_by = ", ".join(f"{column} DESC" for column in order)
    rank = expr(
        f"row_number() OVER (PARTITION BY _key_hash, {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        with_key_hash(rows, keys)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_key_hash", "_rank")
    )


def keep_last_by_bitmap(
    rows: DataFrame, keys: Sequence[str], file_col: str, row_num_col: str
) -> DataFrame:
    """Deduplicate like ``keep_last``, for wide rows numbered within their file. ``keys`` must include ``file_col``.

    Only the keys are shuffled. Full rows are sorted only for files whose row numbers do not uniquely identify them.
    """

    def dedupe_by_bitmap(df: DataFrame) -> DataFrame:
        return (
            mark_last(df, keys, file_col, row_num_col).filter("is_last").drop("is_last")
        )

    invalid_files = _files_with_invalid_row_numbers(rows, file_col, row_num_col)
    if invalid_files.isEmpty():
        return dedupe_by_bitmap(rows)
    invalid_files = materialize(invalid_files.distinct(), "ambiguous")
    valid, invalid = (
        lookup_join(rows, invalid_files, [file_col], how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    return dedupe_by_bitmap(valid).unionByName(keep_last(invalid, keys, [row_num_col]))


def mark_last(
    rows: DataFrame, keys: Sequence[str], file_col: str, row_num_col: str
) -> DataFrame:
    """Add ``is_last``, flagging the highest row number for each key in a file. ``keys`` must include ``file_col``.

    The highest row numbers are computed from the keys alone and joined back as a bitmap with one bit per row,
    so the rows are never sorted. They are shuffled only if the bitmap is too large to broadcast.
    """
    block, word, bit = _bitmap_position(row_num_col)
    words_sql = ", ".join(
        f"bit_or(IF({word} = {index}, {bit}, 0L))" for index in range(BLOCK_WORDS)
    )
    last_rows = summarise(
        rows, keys, **{row_num_col: f"max({row_num_col})"}
    ).withColumn("_block", expr(block))
    with scaled_shuffle_partitions(rows), limit_task_input_size(rows.sparkSession):
        bitmap = materialize(
            summarise(last_rows, [file_col, "_block"], _words=f"array({words_sql})"),
            "marks",
        )
    join_hint = (
        "broadcast" if bitmap.count() <= MAX_BROADCAST_BLOCKS else "shuffle_hash"
    )
    joined = rows.withColumn("_block", expr(block)).join(
        bitmap.hint(join_hint), [file_col, "_block"], "left"
    )
    return joined.select(
        *rows.columns, expr(f"coalesce(_words[{word}] & {bit}, 0) != 0 AS is_last")
    )


def _bitmap_position(column: str) -> tuple[str, str, str]:
    """Return SQL expressions for the block index, word index within the block and bit mask of a row number column."""
    shift = (64 * BLOCK_WORDS - 1).bit_length()
    return (
        f"({column} >> {shift})",
        f"int(shiftright({column}, 6) & {BLOCK_WORDS - 1})",
        f"(1L << int({column} & 63))",
    )


def _files_with_invalid_row_numbers(
    rows: DataFrame, file_col: str, row_num_col: str
) -> DataFrame:
    """Return the files where nulls or duplicate row numbers leave a row without a unique bit. Files may repeat."""
    *_, bit = _bitmap_position(row_num_col)
    positions = rows.selectExpr(
        file_col,
        f"{row_num_col} >> 6 AS _word",
        f"IF({file_col} IS NULL, NULL, {bit}) AS _bit",
    )
    words = summarise(
        positions, [file_col, "_word"], apart="count(*) <=> bit_count(bit_or(_bit))"
    )
    return words.filter("NOT apart").select(file_col)
