"""Language-agnostic, document-level surface features for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nutrilake.llm.words import Words, sum_runs

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&@^~=+",
    "|<>/\\[]{}_",
)
_IN_CLASS = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 4, 20
_REPEAT_SIZES = (1, 2, 5)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain words.

    Features are the ratios of bytes in each class, of short, long and consecutively repeated words, and of repeated
    n-grams. The square root and square of each ratio are included so that a linear model can fit nonlinear effects.
    The last feature is the log-scaled word count.
    """
    words = Words.between_blanks(texts)
    byte_values = np.frombuffer(words.data, np.uint8)
    histograms = np.array(
        [
            np.bincount(byte_values[start : end - 1], minlength=256)
            for start, end in pairwise(words.text_starts)
        ]
    )
    byte_ratios = (
        histograms @ _IN_CLASS / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    word_lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(word_lengths), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    word_masks = (
        word_lengths <= _SHORT_WORD_BYTES,
        word_lengths >= _LONG_WORD_BYTES,
        repeats_previous,
    )
    word_ratios = [
        sum_runs(mask, words.bounds) / np.maximum(words.counts, 1)
        for mask in word_masks
    ]

    ratios = np.column_stack(
        [
            byte_ratios,
            *word_ratios,
            *(_repeated_ngram_ratio(words, size) for size in _REPEAT_SIZES),
        ]
    )
    return (
        np.column_stack([ratios, np.sqrt(ratios), ratios**2, np.log1p(words.counts)]),
        words.counts > 0,
    )


def _repeated_ngram_ratio(words: Words, size: int) -> np.ndarray:
    distinct_counts = np.bincount(
        words.distinct_ngrams(size)[1], minlength=len(words.counts)
    )
    return 1 - distinct_counts / np.maximum(words.counts - size + 1, 1)
