"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import statistics
from collections.abc import Iterable
from itertools import count

from nutrilake.functions.text import WHITE_SPACE
from nutrilake.schemas import REQUIRED_HEADERS
from tests.handmade import BOM


def connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of the graph as sets of nodes."""
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes.intersection(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return components


def clipping_passes(values: list[float]) -> dict[float, int]:
    """Map each outlier to the iteration of three-sigma clipping that removes it."""
    removed: dict[float, int] = {}
    for iteration in count(1):
        remaining = [value for value in values if value not in removed]
        if len(remaining) < 2:
            break
        mean, threshold = (
            statistics.fmean(remaining),
            3 * statistics.stdev(remaining) + 1e-9,
        )
        outliers = {
            value: iteration for value in remaining if abs(value - mean) > threshold
        }
        if not outliers:
            break
        removed |= outliers
    return removed


def parse_csv_records(text: str) -> list[tuple]:
    """Return the required fields of each record, or an empty list if the header is invalid."""
    header, *records = [
        cells
        for cells in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if cells
    ] or [[]]
    names = [name.strip(WHITE_SPACE) for name in header]
    if len(set(names)) < len(names) or not set(names).issuperset(REQUIRED_HEADERS):
        return []
    return [
        tuple(dict(zip(names, cells)).get(name) or None for name in REQUIRED_HEADERS)
        for cells in records
    ]
