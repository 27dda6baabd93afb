"""Deduplicate passages within and across documents using a sliding window of sentences.

Each sentence starts a span. Spans are joined across the corpus on a 64-bit hash of their words; the first occurrence
is kept and the sentences of all others are removed. Duplicate detection shuffles only hashes and offsets. First
occurrences are computed with map-side partial aggregation, and the most frequent spans use a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from nutrilake.llm.expressions import let
from nutrilake.llm.joins import (
    doc_key,
    join_skewed_keys,
    join_texts,
    staged,
    stage_with_cleanup,
)
from nutrilake.llm.words import Words, to_list_array, hash_runs, make_text_udf

_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


@dataclass(frozen=True)
class SpanConfig:
    """A span is the shortest sequence of at least ``sentences`` sentences and ``min_words`` words.

    The minimum word count prevents false matches on short, common phrases. Fewer sentences suffice once they reach
    ``long_words`` words, so passages of one or two long sentences are also detected.

    With very long sentences, a window of ``passage_words`` words may contain no complete span. Only those windows fall
    back to a fragment of ``fragment_words`` words, selected by content alone. A duplicate passage of that length is
    therefore detected regardless of its punctuation or position, provided its copies have the same line breaks.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 20
    passage_words: int = 50
    fragment_words: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.fragment_words <= self.passage_words:
            raise ValueError(
                "a fragment needs at least one word and must fit in a passage"
            )


class _HashedSpans(NamedTuple):
    """Span hashes with their word index ranges, from ``firsts`` (inclusive) to ``stops`` (exclusive)."""

    hashes: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and the ``removed`` ranges for each input row.

    Ranges are ``[start, end)`` character offsets into the original text and include trailing whitespace. A sentence
    ends at a line break or at a word ending in one of ``.!?``. Matching ignores case and whitespace. The occurrence
    kept is the earliest one in the document with the smallest id, with nulls sorted last. Duplicate rows count as one
    document and get the same result. Null texts stay null, and texts shorter than a span are unchanged.
    """
    duplicate_ranges = stage_with_cleanup(
        docs.sparkSession, "cuts", lambda: _find_duplicate_ranges(docs, rule)
    )
    joined = join_texts(docs.select(doc_key(), "text"), duplicate_ranges, "left")
    remove_ranges_udf = make_text_udf(
        _remove_ranges_batch,
        "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>",
    )
    result = remove_ranges_udf(when(col("cuts").isNotNull(), col("text")), col("cuts"))
    return joined.withColumn("result", result).select(
        "doc_key.doc_id",
        coalesce("result.text", "text").alias("text"),
        expr(
            "aggregate(result.removed, 0L, (sum, range) -> sum + range.end - range.start)"
        ).alias("removed_chars"),
        "result.removed",
    )


def _find_duplicate_ranges(docs: DataFrame, rule: SpanConfig) -> DataFrame:
    """Return the byte ranges covered by duplicate spans, with one row per affected document."""
    extract_spans_udf = make_text_udf(
        partial(_extract_spans, rule=rule),
        "array<struct<span: bigint, start: int, end: int>>",
    )
    doc_spans = docs.select(doc_key(), extract_spans_udf("text").alias("spans"))
    spans = staged(doc_spans.select("doc_key", inline("spans")), "spans")
    position = struct("doc_key", "start")
    span_stats = spans.groupBy("span").agg(
        count("*").alias("uses"), F.min(position).alias("first")
    )
    repeated_spans = join_skewed_keys(
        spans, staged(span_stats.filter("uses > 1"), "repeated-spans"), "span", "uses"
    )
    range_bounds = let(
        let(collect_set(struct("start", "end")), _normalize_nested_ranges),
        _merged_range_bounds,
    )
    return (
        repeated_spans.filter(position != col("first"))
        .groupBy("doc_key")
        .agg(range_bounds.alias("cuts"))
    )


def _normalize_nested_ranges(ranges: Column) -> Column:
    """Sort starts and ends independently and pair them up, which removes nesting while preserving the union."""
    return arrays_zip(
        *(sort_array(ranges[field]).alias(field) for field in ("start", "end"))
    )


def _merged_range_bounds(ranges: Column) -> Column:
    """Merge ranges sorted by both start and end into a flat array of alternating start and end offsets."""
    opening_ranges = F.filter(
        ranges,
        lambda interval, i: (i == 0) | (interval["start"] > get(ranges, i - 1)["end"]),
    )
    closing_ranges = F.filter(
        ranges,
        lambda interval, i: coalesce(
            interval["end"] < get(ranges, i + 1)["start"], lit(True)
        ),
    )
    return sort_array(concat(opening_ranges["start"], closing_ranges["end"]))


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return each sentence's first word index, followed by the total word count. Sentences never span texts."""
    byte_values = np.frombuffer(words.data, np.uint8)
    last_bytes = byte_values[words.ends - 1]
    penultimate_bytes = byte_values[words.ends - 2]
    is_boundary = np.ones(len(last_bytes) + 1, bool)
    is_boundary[1:] = np.isin(last_bytes, _STOPS) | (
        np.isin(last_bytes, _CLOSERS) & np.isin(penultimate_bytes, _STOPS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(byte_values == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _extract_spans(texts: pa.Array, rule: SpanConfig) -> pa.Array:
    words = Words.between_blanks(pc.ascii_lower(texts))
    sentence_spans = _hash_sentence_spans(words, rule)
    all_spans = _HashedSpans(
        *map(
            np.concatenate,
            zip(
                sentence_spans, _select_minimizer_fragments(words, sentence_spans, rule)
            ),
        )
    )
    order = np.argsort(all_spans.firsts, kind="stable")
    hashes, starts, stops = (values[order] for values in all_spans)

    word_offsets = np.append(words.starts, len(words.data))
    text_indices = words.owners[starts]
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1] - 1
    fields = {
        "span": hashes.view(np.int64),
        "start": (word_offsets[starts] - text_starts).astype(np.int32),
        "end": (np.minimum(word_offsets[stops], text_ends) - text_starts).astype(
            np.int32
        ),
    }
    return to_list_array(text_indices, len(texts), fields)


def _hash_sentence_spans(words: Words, rule: SpanConfig) -> _HashedSpans:
    bounds = _sentence_bounds(words)
    first_words = bounds[:-1]
    starts = np.arange(len(bounds) - 1)
    sentence_hashes = hash_runs(words.hashes, first_words, np.diff(bounds))

    default_stops = np.maximum(
        starts + rule.sentences, np.searchsorted(bounds, first_words + rule.min_words)
    )
    stops = np.minimum(
        default_stops, np.searchsorted(bounds, first_words + rule.long_words)
    )
    is_complete = (
        stops <= np.searchsorted(bounds, words.bounds[1:])[words.owners[first_words]]
    )
    starts = starts[is_complete]
    stops = stops[is_complete]
    return _HashedSpans(
        hash_runs(sentence_hashes, starts, stops - starts),
        bounds[starts],
        bounds[stops],
    )


def _select_minimizer_fragments(
    words: Words, spans: _HashedSpans, rule: SpanConfig
) -> _HashedSpans:
    """For each passage with no span strictly inside it, select the first fragment starting with the minimum word hash.

    Overlapping passages usually select the same fragment, as in winnowing (Schleimer, Wilkerson and Aiken, 2003).
    """
    num_words = len(words.hashes)
    next_stops = np.repeat(
        np.append(spans.stops, num_words),
        np.diff(spans.firsts, prepend=0, append=num_words),
    )
    limits = np.minimum(next_stops, words.bounds[1:][words.owners])
    minimizers = passage_starts = np.flatnonzero(
        np.arange(num_words) + rule.passage_words <= limits
    )
    for offset in range(1, rule.passage_words - rule.fragment_words + 1):
        minimizers = np.where(
            words.hashes[passage_starts + offset] < words.hashes[minimizers],
            passage_starts + offset,
            minimizers,
        )
    starts = np.unique(minimizers)
    lengths = np.full(len(starts), rule.fragment_words)
    return _HashedSpans(
        hash_runs(words.hashes, starts, lengths), starts, starts + lengths
    )


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    results = map(_remove_ranges, texts.to_pylist(), cuts.to_pylist())
    return pa.array(results, pa.struct({"text": pa.string(), "removed": ranges_type}))


def _remove_ranges(
    text: str | None, edges: list[int]
) -> tuple[str | None, list[tuple[int, int]]]:
    """Remove the byte ranges given as alternating start and end offsets in ``edges``.

    Return the remaining text and the removed ranges as character offsets.
    """
    if text is None:
        return None, []
    data = text.encode()
    parts = [
        data[start:end].decode() for start, end in zip([0, *edges], [*edges, len(data)])
    ]
    offsets = np.cumsum([len(part) for part in parts]).tolist()
    return "".join(parts[0::2]), list(zip(offsets[0::2], offsets[1::2]))
