"""Detect licence notices in documents by patience alignment against templates.

A notice is a short span that can appear anywhere in a text, so each template is aligned with every span that contains
enough of its words. The scan is a projection without a shuffle, and the templates are serialised with the UDF.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nutrilake.llm.alignment import Pair, patience_align
from nutrilake.llm.license_templates import TEMPLATES, Template
from nutrilake.llm.words import Words, lengths_to_offsets, make_text_udf

# Maximum notice length as a multiple of the template length, to allow for inserted words.
MAX_STRETCH = 2
# Templates with at least this many words are aligned at a fixed number of offsets per template length, not at every word.
_LONG_TEMPLATE_WORDS, _STARTS_PER_LENGTH = 64, 8


class _EncodedTemplate(NamedTuple):
    """A template encoded as word ids, with the minimum number of words a notice must match."""

    license: str
    words: list[int]
    required: frozenset[int]
    needed: int


class _Notice(NamedTuple):
    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and ``coverage``, and ``notices`` for each row, including duplicates.

    Coverage is the fraction of a template's words matched in order, ignoring case and punctuation. A notice spans
    word offsets ``start`` to ``end`` (exclusive). Notices are ranked by matched words minus missing and inserted words,
    with ties broken by name and position. Among overlapping notices, only the best is kept. A text with no notice,
    including a null or empty one, gets a null licence, coverage 0 and an empty list. Templates without words are ignored.
    """
    texts = [
        text for template in templates for text in (template.text, template.required)
    ]
    words = Words.normalised(pa.array(texts, pa.string()))
    vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
    encoded_texts = [ids.tolist() for ids in np.split(word_ids, words.bounds[1:])]
    patterns = [
        _EncodedTemplate(
            template.license,
            template_ids,
            frozenset(required_ids),
            max(math.ceil(min_coverage * len(template_ids)), 1),
        )
        for template, template_ids, required_ids in zip(
            templates, encoded_texts[0::2], encoded_texts[1::2]
        )
        if template_ids
    ]
    notice_type = "struct<license: string, coverage: double, matched_words: bigint, start: bigint, end: bigint>"
    scan_udf = make_text_udf(
        partial(_scan, vocabulary=vocabulary, patterns=patterns),
        f"array<{notice_type}>",
    )
    return docs.select("doc_id", scan_udf("text").alias("notices")).selectExpr(
        "doc_id",
        "get(notices, 0).license AS license",
        "coalesce(get(notices, 0).coverage, 0D) AS coverage",
        "notices",
    )


def _scan(
    texts: pa.Array, vocabulary: np.ndarray, patterns: Sequence[_EncodedTemplate]
) -> pa.Array:
    words = Words.normalised(texts)
    word_ids = pc.index_in(words.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    known_positions = np.flatnonzero(word_ids >= 0)
    notices = [[] for _ in range(len(texts))]
    present_ids = set(np.flatnonzero(np.bincount(word_ids[known_positions])).tolist())
    for pattern in (pattern for pattern in patterns if pattern.required <= present_ids):
        positions = known_positions[
            np.isin(word_ids[known_positions], pattern.words, kind="table")
        ]
        for first, last in _candidate_spans(
            positions, word_ids[positions], words.owners[positions], pattern
        ):
            text_index = words.owners[first]
            notices[text_index] += _match_notices(
                pattern,
                word_ids[first : last + 1].tolist(),
                int(first - words.bounds[text_index]),
            )
    fields = dict(
        zip(
            _Notice._fields,
            [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()],
        )
    )
    return pa.array(map(_select_non_overlapping, notices), pa.list_(pa.struct(fields)))


def _candidate_spans(
    positions: np.ndarray,
    word_ids: np.ndarray,
    text_indices: np.ndarray,
    pattern: _EncodedTemplate,
) -> Iterator[Pair]:
    """Yield the first and last word positions of each span with enough pattern words, including all required ones.

    Two spans start at each occurrence of a pattern word. One has the pattern's length, so an adjacent notice cannot
    make its words non-unique, and a longer one allows for insertions. For long patterns, neighbouring spans are
    merged so that the cost scales only with text length, not with pattern length.
    """
    stride = (
        len(pattern.words) // _STARTS_PER_LENGTH
        if len(pattern.words) >= _LONG_TEMPLATE_WORDS
        else 1
    )
    block_ids = (
        positions - positions[np.searchsorted(text_indices, text_indices)]
    ) // stride
    text_ends = np.searchsorted(text_indices, text_indices, "right")
    required_prefix_sums = [
        lengths_to_offsets(word_ids == word_id) for word_id in pattern.required
    ]
    for length in (len(pattern.words), MAX_STRETCH * len(pattern.words)):
        stops = np.minimum(np.searchsorted(positions, positions + length), text_ends)
        starts = np.flatnonzero(stops - np.arange(len(positions)) >= pattern.needed)
        for prefix_sum in required_prefix_sums:
            starts = starts[prefix_sum[stops[starts]] > prefix_sum[starts]]
        for _, group in groupby(
            starts.tolist(), lambda i: (text_indices[i], block_ids[i])
        ):
            block_starts = list(group)
            yield int(positions[block_starts[0]]), int(
                positions[stops[block_starts[-1]] - 1]
            )


def _match_notices(
    pattern: _EncodedTemplate, span: list[int], offset: int
) -> Iterator[_Notice]:
    """Yield the notice matched in ``span``, if any. ``offset`` is the span's starting word position in its text."""
    matches = patience_align(pattern.words, span)
    if len(matches) >= pattern.needed and pattern.required.issubset(
        span[position] for _, position in matches
    ):
        start = offset + matches[0][1]
        end = offset + matches[-1][1] + 1
        yield _Notice(
            pattern.license, len(matches) / len(pattern.words), len(matches), start, end
        )


def _select_non_overlapping(notices: list[_Notice]) -> list[_Notice]:
    def sort_key(notice: _Notice) -> tuple:
        n_missing = round(notice.matched_words / notice.coverage) - notice.matched_words
        n_inserted = notice.end - notice.start - notice.matched_words
        return (
            n_missing + n_inserted - notice.matched_words,
            notice.license,
            notice.start,
        )

    selected, covered_positions = [], set()
    for notice in sorted(notices, key=sort_key):
        if covered_positions.isdisjoint(positions := range(notice.start, notice.end)):
            selected.append(notice)
            covered_positions.update(positions)
    return selected
