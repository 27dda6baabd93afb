"""Partition numbers into windows of near-equal sum using the Karmarkar-Karp differencing method (1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# A window's total size and the indices of its members.
Window = tuple[int, list[int]]


class Part(NamedTuple):
    """A slice of the item at index ``item``: ``size`` units from offset ``start``. Usually the whole item."""

    item: int
    start: int
    size: int


def partition_balanced(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition the sizes into at most ``num_windows`` non-empty windows.

    Each size starts as a partial partition with one non-empty window. The two most imbalanced partitions are merged,
    pairing the largest windows of one with the smallest of the other, until one remains. Each partition is a heap of
    only its non-empty windows, so merge cost is bounded by the smaller side's window count.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_total, left), (_, _, right_max_total, right) = heappop(
            partitions
        ), heappop(partitions)
        smaller, merged = sorted((left, right), key=len)
        # The largest windows on each side pair with empty ones, so only the smallest non-empty windows need combining.
        overlap = range(len(left) + len(right) - num_windows)
        targets, sources = [heappop(merged) for _ in overlap], [
            heappop(smaller) for _ in overlap
        ]
        combined = [
            (a + b, a_members + b_members)
            for (a, a_members), (b, b_members) in zip(targets, reversed(sources))
        ]
        for window in smaller + combined:
            heappush(merged, window)
        max_total = max(max_total, right_max_total, *(total for total, _ in combined))
        min_total = merged[0][0] if len(merged) == num_windows else 0
        heappush(partitions, (min_total - max_total, tiebreaker, max_total, merged))
    return partitions[0][3] if partitions else []


def pack_windows(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Pack the sizes into balanced windows within ``capacity``, returning each window as a list of parts.

    The window count starts at the minimum that could hold the total and grows by 0.25% (at least one) while any window
    exceeds capacity. Some inputs never pack well, such as many sizes just over half the capacity. So once the count has
    grown and another step would push the padding fraction above ``max_padding``, overflowing items are split instead.
    """
    min_windows = num_windows = max(-(-sum(sizes) // capacity), 1)
    while True:
        windows = partition_balanced(sizes, num_windows)
        next_num_windows = num_windows + max(num_windows // 400, 1)
        exceeds_padding = (
            num_windows > min_windows
            and sum(sizes) < (1 - max_padding) * capacity * next_num_windows
        )
        if exceeds_padding or all(total <= capacity for total, _ in windows):
            return _redistribute_overflow(
                sizes,
                [members for _, members in windows]
                + [[]] * (num_windows - len(windows)),
                capacity,
            )
        num_windows = next_num_windows


def _redistribute_overflow(
    sizes: Sequence[int], windows: list[list[int]], capacity: int
) -> list[list[Part]]:
    """Move each window's overflow into windows with spare capacity, splitting items as needed."""
    parts = [[] for _ in windows]
    free_space = [capacity] * len(windows)
    overflow = []

    def assign_part(part: Part, window: int) -> None:
        assigned_size = min(part.size, free_space[window])
        free_space[window] -= assigned_size
        if assigned_size:
            parts[window].append(part._replace(size=assigned_size))
        if assigned_size < part.size:
            overflow.append(
                Part(part.item, part.start + assigned_size, part.size - assigned_size)
            )

    for window, members in enumerate(windows):
        for item in sorted(members, key=lambda member: (sizes[member], member)):
            assign_part(Part(item, 0, sizes[item]), window)
    for window in sorted(
        range(len(windows)),
        key=lambda index: (free_space[index] == capacity, -free_space[index]),
    ):
        while overflow and free_space[window]:
            assign_part(overflow.pop(), window)
    return [window_parts for window_parts in parts if window_parts]
