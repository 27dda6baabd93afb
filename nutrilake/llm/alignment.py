"""Word sequence alignment: Smith-Waterman for edited copies and patience diff for templates."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

Pair = tuple[int, int]


class LocalAlignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Find the best local alignment in O(len(passage)) memory. Ties go to the one that ends first in the query.

    Each cell encodes ``score * width + start_column``, so no traceback is needed.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_penalties = zero_score_row * (GAP * width)
    row = zero_score_row
    best = LocalAlignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row = np.maximum(row + GAP * width, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row // width).argmax())
        score, start = divmod(int(row[end]), width)
        if score > best.score:
            best = LocalAlignment(score, start, end)
    return best


def patience_align(
    template: Sequence[Hashable], text: Sequence[Hashable]
) -> list[Pair]:
    """Return the (template, text) positions of matched words, ascending in both.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is matched. The
    process repeats on the remaining gaps, where more words are unique. A gap without anchors falls back to matching
    its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        left, right = gaps.pop()
        if not left or not right:
            continue
        text_positions = _unique_word_positions(text, right)
        anchors = [
            (pos, text_positions[word])
            for word, pos in _unique_word_positions(template, left).items()
            if word in text_positions
        ]
        gap_matches = _longest_increasing_subsequence(
            anchors
        ) or _match_prefix_or_suffix(template, text, left, right)
        if gap_matches:
            matches += gap_matches
            before, after = [(left.start - 1, right.start - 1), *gap_matches], [
                *gap_matches,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(before, after)
            ]
    return sorted(matches)


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    positions = {}
    for pos in span:
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def _match_prefix_or_suffix(
    template: Sequence[Hashable], text: Sequence[Hashable], left: range, right: range
) -> list[Pair]:
    """Match a gap's common prefix, or else its common suffix, if it is adjacent to an already matched word."""

    def match_run(step: int) -> list[Pair]:
        return sorted(
            takewhile(
                lambda pair: template[pair[0]] == text[pair[1]],
                zip(left[::step], right[::step]),
            )
        )

    steps = [1] * (left.start > 0) + [-1] * (left.stop < len(template))
    return next(filter(None, map(match_run, steps or [1])), [])


def _longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
