"""Detect training documents that contain a verbatim or edited benchmark item.

Rare word n-grams from the items serve as seeds. They are joined with the n-grams of all documents, and the passage
around each match is aligned with the item using Smith-Waterman. A fixed-size bitmap filters out nearly all other n-grams
map-side, so shuffle volume scales with the matches rather than the corpus. The benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from nutrilake.llm.alignment import MATCH, LocalAlignment, smith_waterman
from nutrilake.llm.joins import (
    doc_key,
    join_uniform_keys,
    join_texts,
    staged,
    stage_with_cleanup,
    exclude_documents,
)
from nutrilake.llm.words import Words, to_list_array, make_text_udf, slice_by_bytes
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise
from nutrilake.operators.sizing import coalesce_if_tiny

# Approximate number of candidate items aligned with a document per batch. Batching avoids skew by spreading a document
# that quotes an entire benchmark across tasks.
ITEMS_PER_BATCH = 256

_BITMAP_WORDS = 1 << 20
_NGRAMS_SCHEMA = "array<struct<seed: bigint, place: int>>"
_ALIGNMENTS_SCHEMA = (
    "array<struct<item_id: bigint, item_words: int, score: int, start: int, end: int>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is a seed if the joint corpus probability of its words, times the number of items
    sharing it, is at most ``2 ** -rare_bits``. The rarer half of an item's n-grams always qualify.
    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a leak if its score
    reaches both ``min_similarity`` of an exact copy's and that of ``min_words`` matches, or that of ``sure_words``
    matches alone. Items shorter than ``min_words`` must match in full, and items shorter than a seed are ignored.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` and the ``leaks`` for each input row.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Each leak has an item id, a similarity and a document word
    span ``[start, end)``. Leaks are sorted by descending similarity, then item id. Matching ignores case and
    punctuation; null and empty texts never match. Duplicate documents get the same result; duplicate items count once.
    """
    joined_df = join_uniform_keys(
        docs_df.select(doc_key()),
        _find_leaks(docs_df, benchmark_df, rule),
        "doc_key",
        "left",
    )
    return joined_df.selectExpr(
        "doc_key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks[0].similarity, 0D) AS similarity",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all columns."""
    return exclude_documents(docs_df, _find_leaks(docs_df, benchmark_df, rule))


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    def compute_leaks() -> DataFrame:
        items = _prepare_benchmark_items(benchmark_df, rule)
        candidates_df = _batch_candidate_items(
            _find_seed_matches(docs_df, _select_rare_seeds(docs_df, items, rule), rule),
            items,
        )
        texts_df = join_texts(
            docs_df.select(doc_key(), "text"), candidates_df
        ).dropDuplicates(["doc_key", "bundle"])
        aligned_df = texts_df.select(
            "doc_key",
            make_text_udf(_align_candidates, _ALIGNMENTS_SCHEMA)("text", "items").alias(
                "alignments"
            ),
        )
        return _rank_leaks(aligned_df.select("doc_key", inline("alignments")), rule)

    return stage_with_cleanup(docs_df.sparkSession, "leaks", compute_leaks)


def _rank_leaks(alignments_df: DataFrame, rule: ContaminationConfig) -> DataFrame:
    min_matches_sql = f"least(greatest(item_words * {rule.min_similarity}, {rule.min_words}), {rule.sure_words}, item_words)"
    leak = struct(
        "item_id",
        expr(f"score / {MATCH} / item_words").alias("similarity"),
        "start",
        "end",
    )
    leaks_df = alignments_df.filter(f"score >= {MATCH} * {min_matches_sql}").select(
        "doc_key", leak.alias("leak")
    )
    return summarise(
        leaks_df,
        ["doc_key"],
        leaks="sort_array(collect_list(struct(-leak.similarity, leak))).leak",
    )


def _prepare_benchmark_items(
    benchmark_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return the distinct items long enough to contain a seed, with a unique id, hashed ``words`` and ``ngrams``."""
    words_udf = make_text_udf(_hash_words, "array<bigint>")
    ngrams_udf = make_text_udf(
        partial(_extract_ngrams, size=rule.seed_words), _NGRAMS_SCHEMA
    )
    items = (
        coalesce_if_tiny(benchmark_df)
        .select(col("item_id").cast("bigint"), "text")
        .distinct()
    )
    hashed_df = items.select(
        "item_id", words_udf("text").alias("words"), ngrams_udf("text").alias("ngrams")
    )
    valid_df = hashed_df.filter(F.size("words") >= rule.seed_words)
    return staged(valid_df.withColumn("item", monotonically_increasing_id()), "items")


def _select_rare_seeds(
    docs_df: DataFrame, items: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return each rare ``seed`` with its ``item`` and ``item_place``, using corpus-wide word frequencies."""
    items = coalesce_if_tiny(items)
    words_df = items.select("item", posexplode("words").alias("place", "word"))
    partial_counts_df = docs_df.select("text").mapInArrow(
        partial(_count_words, _build_bitmap_filter(words_df, "word")),
        "word long, uses long",
    )
    word_counts_df = staged(
        summarise(partial_counts_df, ["word"], uses="sum(uses)"), "word-counts"
    )
    total_words = word_counts_df.agg(F.sum("uses")).first()[0] or 0

    item_window = Window.partitionBy("item")
    word_bits = log2((total_words + 1) / (coalesce("uses", lit(0)) + 1))
    ngram_bits = F.sum(word_bits).over(
        item_window.orderBy("place").rowsBetween(0, rule.seed_words - 1)
    )
    surprisal_df = lookup_join(words_df, word_counts_df, ["word"]).select(
        "item", "place", ngram_bits.alias("bits")
    )
    ngrams_df = items.select("item", inline("ngrams"))
    seed_counts_df = staged(
        summarise(ngrams_df, ["seed"], sharers="count(*)"), "seed-sharing"
    )
    scored_df = lookup_join(ngrams_df, seed_counts_df, ["seed"]).join(
        surprisal_df, ["item", "place"]
    )
    scored_df = scored_df.withColumn("bits", expr("round(bits - log2(sharers), 6)"))
    threshold = least(median("bits").over(item_window), lit(rule.rare_bits))
    seeds_df = scored_df.withColumn("bar", threshold).filter("bits >= bar")
    return staged(
        seeds_df.select("seed", "item", col("place").alias("item_place")), "seeds"
    )


def _find_seed_matches(
    docs_df: DataFrame, seeds_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return the candidate start word offsets (``origins``) for each document and item that share a seed."""
    ngrams_udf = make_text_udf(
        partial(
            _extract_ngrams,
            size=rule.seed_words,
            wanted=_build_bitmap_filter(seeds_df, "seed"),
        ),
        _NGRAMS_SCHEMA,
    )
    doc_ngrams_df = docs_df.select(doc_key(), ngrams_udf("text").alias("ngrams"))
    exploded_df = staged(
        doc_ngrams_df.select("doc_key", inline("ngrams")), "sieved-ngrams"
    )
    matches_df = lookup_join(exploded_df, seeds_df, ["seed"], "inner")
    return staged(
        summarise(
            matches_df,
            ["doc_key", "item"],
            origins="sort_array(collect_set(place - item_place))",
        ),
        "hits",
    )


def _batch_candidate_items(matches_df: DataFrame, items: DataFrame) -> DataFrame:
    """Group each document's candidate ``items`` into alignment batches, numbered by ``bundle``."""
    batch_counts_df = summarise(
        matches_df, ["doc_key"], bundles=f"ceil(count(*) / {ITEMS_PER_BATCH})"
    )
    skewed_docs_df = staged(batch_counts_df.filter("bundles > 1"), "crowded")
    salted_df = lookup_join(matches_df, skewed_docs_df, ["doc_key"]).withColumn(
        "bundle", expr("pmod(xxhash64(item), nvl(bundles, 1))")
    )
    enriched_df = lookup_join(
        salted_df, items.drop("ngrams"), ["item"], "inner", typical=matches_df
    )
    batches_df = summarise(
        enriched_df,
        ["doc_key", "bundle"],
        items="collect_list(struct(item_id, words, origins))",
    )
    return staged(batches_df, "suspects")


def _build_bitmap_filter(
    rows: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed 8 MiB broadcast membership filter for the column's hashes. Only false positives are possible."""
    slots_df = rows.selectExpr(
        f"int(({column} >> 6) & {_BITMAP_WORDS - 1}) AS slot",
        f"1L << int({column} & 63) AS bit",
    )
    slot_masks = summarise(slots_df, ["slot"], bits="bit_or(bit)").toArrow()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda hashes: (
            broadcast_bitmap.value[(hashes >> 6) & (_BITMAP_WORDS - 1)] >> (hashes & 63)
        )
        & 1
        == 1
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.normalised(texts)
    return to_list_array(words.owners, len(texts), words.hashes.view(np.int64))


def _count_words(
    wanted: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for words that pass ``wanted``. All other words are counted under a null key."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            hashes = Words.normalised(batch["text"][row_slice]).hashes.view(np.int64)
            words, counts = np.unique(hashes[wanted(hashes)], return_counts=True)
            words_with_null = pa.concat_arrays(
                [pa.array(words), pa.nulls(1, pa.int64())]
            )
            yield pa.record_batch(
                {
                    "word": words_with_null,
                    "uses": np.append(counts, len(hashes) - counts.sum()),
                }
            )


def _extract_ngrams(
    texts: pa.Array, size: int, wanted: Callable | None = None
) -> pa.Array:
    words = Words.normalised(texts)
    hashes, starts = words.ngrams(size)
    if wanted:
        mask = wanted(hashes)
        hashes, starts = hashes[mask], starts[mask]
    text_indices = words.owners[starts]
    return to_list_array(
        text_indices,
        len(texts),
        {
            "seed": hashes,
            "place": (starts - words.bounds[text_indices]).astype(np.int32),
        },
    )


def _align_candidates(texts: pa.Array, suspects: pa.Array) -> pa.Array:
    words = Words.normalised(texts)
    results = []
    for index, items in enumerate(suspects):
        text = words.of_text(index).view(np.int64)
        results.append(
            [
                (item["item_id"], len(item["words"]), *_best_alignment(item, text))
                for item in items.as_py()
            ]
        )
    fields = {
        "item_id": pa.int64(),
        **dict.fromkeys(["item_words", "score", "start", "end"], pa.int32()),
    }
    return pa.array(results, pa.list_(pa.struct(fields)))


def _best_alignment(item: dict, text: np.ndarray) -> LocalAlignment:
    """Return the item's best alignment across candidate passages, each padded on both sides to allow insertions."""
    origins = np.array(item["origins"])
    size = len(item["words"])
    best = LocalAlignment(0, 0, 0)
    for cluster in np.split(origins, np.flatnonzero(np.diff(origins) > 3 * size) + 1):
        offset = max(int(cluster[0]) - size, 0)
        score, start, end = smith_waterman(
            item["words"], text[offset : cluster[-1] + 2 * size]
        )
        if score > best.score:
            best = LocalAlignment(score, offset + start, offset + end)
    return best
