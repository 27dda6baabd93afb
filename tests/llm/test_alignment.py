"""Test Smith-Waterman and patience alignment against their textbook definitions."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nutrilake.llm.alignment import patience_align, smith_waterman

SEQUENCES = st.lists(st.integers(0, 5), max_size=25)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + (2 if a == b else -1),
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_matches_equal_words_in_order(template, text):
    matches = patience_align(template, text)
    assert all(template[a] == text[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(patience_align(template, template)) == len(template)


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_patience_aligns_unique_words_by_longest_increasing_subsequence(text):
    increasing_lengths = [
        size
        for size in range(9)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    ]
    assert len(patience_align(range(8), text)) == max(increasing_lengths)


def test_patience_matches_repeated_words_between_anchors():
    template = "of the red of the blue".split()
    text = "the x of the red y of z the blue of".split()
    assert patience_align(template, text) == [
        (0, 2),
        (1, 3),
        (2, 4),
        (3, 6),
        (4, 8),
        (5, 9),
    ]
