"""Vectorized tokenization and word hashing for text batches, with helpers to run such code as an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from nutrilake.session import get_unset_settings

# Approximate bytes of text processed at a time, to bound task memory. A single text is never split.
SLICE_BYTES = 1 << 20
# Sending a text batch to Python creates several off-heap copies, which the executor is slow to free.
TEXT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3000000"}

_WHITE_SPACE = b" \t\n\v\f\r"
_NON_WHITE_SPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# SplitMix64 constants.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    The setting is not restored, because Spark only reads it when the caller triggers an action.
    """
    for name, value in get_unset_settings(spark, TEXT_BATCH_SETTINGS).items():
        spark.conf.set(name, value)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps a text array, plus any extra columns, to one value per row."""

    def apply_in_slices(*columns):
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not copy the call into filters and evaluate it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices containing about ``size`` bytes of text each."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(offsets))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def hash_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash of each run of values. Runs may overlap."""
    positions = positions_within_runs(lengths)
    position_encoded = (
        values[np.repeat(starts, lengths) + positions]
        + positions.view(np.uint64) * _STEP
    )
    return sum_runs(_mix_hash(position_encoded), lengths_to_offsets(lengths))


def to_list_array(
    list_ids: np.ndarray, num_lists: int, values: np.ndarray | dict[str, np.ndarray]
) -> pa.ListArray:
    """Group values or structs into ``num_lists`` lists. ``list_ids`` gives each one's list index and must be sorted."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(num_lists + 1)).astype(np.int32), values
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a newline-delimited UTF-8 buffer of the texts and their start offsets. Nulls are treated as empty."""
    parts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return (
        b"\n".join([b"", *parts, b"\n" * 8]),
        lengths_to_offsets([len(part) + 1 for part in parts]) + 1,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


class Words:
    """The flattened words of a text batch, with each word's byte range, 64-bit hash and source text index."""

    def __init__(self, data: bytes, text_starts: np.ndarray, word_mask: np.ndarray):
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.data, self.text_starts = data, text_starts
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = self._hash_eight_bytes_at_a_time()

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        data, text_starts = concat_utf8(texts)
        return cls(
            data, text_starts, np.frombuffer(data.translate(_NON_WHITE_SPACE), bool)
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase and tokenize, also treating ASCII, Latin-1 and U+2000 to U+203F punctuation as delimiters."""
        data, text_starts = concat_utf8(pc.utf8_lower(texts))
        byte_values = np.frombuffer(data, np.uint8)
        word_mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
        latin_starts = np.flatnonzero(byte_values == 0xC2)
        general_starts = np.flatnonzero(byte_values == 0xE2)
        word_mask[latin_starts[:, None] + np.arange(2)] = False
        word_mask[
            general_starts[byte_values[general_starts + 1] == 0x80, None] + np.arange(3)
        ] = False
        return cls(data, text_starts, word_mask)

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's hash and first word index. A non-empty text under ``size`` words yields one n-gram."""
        num_words = len(self.hashes)
        remaining = self.bounds[1:][self.owners] - np.arange(num_words)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        ngram_hashes = self.hashes
        for offset in range(1, size):
            ngram_hashes = ngram_hashes * _STEP + padded[
                offset : offset + num_words
            ] * (remaining > offset)
        is_ngram_start = remaining >= size
        is_ngram_start[self.bounds[:-1][self.counts > 0]] = True
        ngram_starts = np.flatnonzero(is_ngram_start)
        return _mix_hash(ngram_hashes[ngram_starts]).view(np.int64), ngram_starts

    def distinct_ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes in ascending order, along with their text indices."""
        ngram_hashes, ngram_starts = self.ngrams(size)
        text_indices = self.owners[ngram_starts]
        for start, end in pairwise(np.searchsorted(ngram_starts, self.bounds).tolist()):
            ngram_hashes[start:end].sort()
        is_first = np.ones(len(ngram_hashes), bool)
        is_first[1:] = (ngram_hashes[1:] != ngram_hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return ngram_hashes[is_first], text_indices[is_first]

    def _hash_eight_bytes_at_a_time(self) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * positions_within_runs(
            block_counts
        )
        remaining_bytes = np.repeat(self.ends, block_counts) - block_starts
        values = (
            uint64_windows[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return sum_runs(
            _mix_hash(values + remaining_bytes.view(np.uint64) * _STEP),
            lengths_to_offsets(block_counts),
        )
