"""Generate prefix-filter signatures such that any two similar token sets share at least one.

Tokens are processed in ascending frequency order. Each rare token is its own signature. Frequent tokens are hashed
into cells, and each pair within a cell is a signature (each triple for the highest frequency class). If a cell of
``m`` tokens shares no ``k``-combination with another set, at least ``m - k + 1`` of them are missing from that set.
The prefix is extended until more tokens would be missing than the similarity threshold allows. Based on Wang, Xiao,
Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text" (2016).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``class_limits`` are the maximum frequencies of tokens indexed individually and in pairs; more frequent tokens are
    indexed in triples. These limits affect join performance but never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (256, 4096)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size must share with a matching set."""
        return -(-size * self.percent // 100)

    def reach(self, size: int, num_missing: int) -> int:
        """Return the maximum size of a set that can match one of this size without ``num_missing`` of its tokens."""
        return (size - num_missing) * (100 + self.percent) // self.percent - size


def prefix_signatures(
    size: int,
    tokens: Sequence[int],
    frequencies: Sequence[int],
    similarity: SimilarityConfig,
) -> dict[int, int]:
    """Map each signature of a set to the maximum size of a matching set, assuming it is their first shared signature.

    ``size`` is the size of the full set. ``tokens`` holds only those also found in other sets, sorted by ``frequencies``.
    """
    max_match_sizes = {}
    # Both sets in a pair must use the same cells, derived from the smaller set's size rounded down to a power of two.
    for bits in range(
        similarity.least_overlap(size).bit_length(), size.bit_length() + 1
    ):
        for signature, num_missing in _prefix(
            size,
            tokens,
            frequencies,
            _cells_per_class(1 << bits >> 1, similarity),
            similarity,
        ):
            max_match_sizes[signature] = max(
                similarity.reach(size, num_missing), max_match_sizes.get(signature, 0)
            )
    return max_match_sizes


def _cells_per_class(size: int, similarity: SimilarityConfig) -> int:
    """Return the number of cells per frequency class.

    More cells produce fewer combinations, but the extra prefix tokens they need are capped at half the minimum overlap.
    """
    num_classes = len(similarity.class_limits)
    return similarity.least_overlap(size) // max(num_classes * (num_classes + 1), 1)


def _prefix(
    size: int,
    tokens: Sequence[int],
    frequencies: Sequence[int],
    num_cells: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    num_missing = size - len(tokens)
    max_missing = size - similarity.least_overlap(size)
    tokens_by_cell = defaultdict(list)
    for token, frequency in zip(tokens, frequencies):
        if num_missing > max_missing:
            return
        num_other_tokens = (
            bisect_left(similarity.class_limits, frequency) if num_cells else 0
        )
        cell = (
            tokens_by_cell[num_other_tokens, token % num_cells]
            if num_other_tokens
            else []
        )
        for other_tokens in combinations(cell, num_other_tokens):
            yield reduce(xor, other_tokens, token), num_missing
        num_missing += len(cell) >= num_other_tokens
        cell.append(token)
