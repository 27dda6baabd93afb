"""Identify the languages of a document and their proportions.

A document is modelled as a sequence of short monolingual segments, and a language as a distribution over byte
trigrams. Expectation-maximisation estimates the proportions; languages are then selected greedily, largest first,
while each improves the likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from nutrilake.llm.joins import staged
from nutrilake.llm.words import (
    to_list_array,
    lengths_to_offsets,
    concat_utf8,
    make_text_udf,
    positions_within_runs,
    slice_by_bytes,
)

UNDETERMINED_LANGUAGE = "und"
# Number of trigram hash buckets. Together with MAX_LANGUAGES, this caps the model size at 64 MiB.
BUCKETS = 1 << 16
MAX_LANGUAGES = 256
SEGMENT_TRIGRAMS = 40

_SMOOTHING = 0.02
_EM_STEPS = 8
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages sorted by name, with each language's log probability for every trigram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on all rows with non-null ``text`` and ``lang``."""
    labelled_df = docs.select("text", "lang").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_trigrams, "lang string, bucket int, uses bigint"
    )
    counts_df = staged(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses")),
        "trigrams",
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")

    table = counts_df.toArrow()
    counts = np.zeros((len(languages), BUCKETS))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table[
        "uses"
    ].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / BUCKETS
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``languages`` for each input row, including duplicates.

    ``languages`` lists each selected ``lang`` and its ``share``, by descending share and then name. Each additional
    language must improve the log likelihood by ``penalty`` times the log of the trigram count. ``lang_pred`` is the
    top language and ``score`` is its share. If the text is null or has no letters, or the model has no languages,
    the result is 'und', score 0 and an empty list.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    lang_names = np.array(model.languages, object)

    def predict_batch(texts: pa.Array) -> pa.Array:
        shares = _estimate_mixtures(texts, broadcast_log_probs.value, penalty)
        text_indices, lang_indices = np.nonzero(shares)
        order = np.lexsort((-shares[text_indices, lang_indices], text_indices))
        fields = {
            "lang": pa.array(lang_names[lang_indices[order]], pa.string()),
            "share": shares[text_indices, lang_indices][order],
        }
        return to_list_array(text_indices, len(texts), fields)

    text_with_letters = when(col("text").rlike(r"\p{L}"), col("text"))
    mixture = make_text_udf(
        predict_batch, "array<struct<lang: string, share: double>>"
    )(text_with_letters)
    top_language = get("languages", 0)
    return docs.select("doc_id", mixture.alias("languages")).select(
        "doc_id",
        coalesce(top_language["lang"], lit(UNDETERMINED_LANGUAGE)).alias("lang_pred"),
        coalesce(top_language["share"], lit(0.0)).alias("score"),
        "languages",
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into that array."""
    data, text_starts = concat_utf8(pc.utf8_lower(texts))
    codes = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8).astype(np.uint32)
    centres = np.flatnonzero(codes[1:-1] != 0)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).take(centres)
    return (trigrams * np.uint32(0x9E3779B1) >> 16).astype(np.intp), np.searchsorted(
        centres, text_starts - 1
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(int)
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_bytes(texts):
                counts_by_lang[lang.as_py()] += np.bincount(
                    _hash_trigrams(texts[row_slice])[0], minlength=BUCKETS
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "uses": counts[buckets],
            }
        )


def _estimate_mixtures(
    texts: pa.Array, log_probabilities: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate the language proportions of each text. Languages not selected for a text get zero."""
    buckets, offsets = _hash_trigrams(texts)
    n_trigrams = np.diff(offsets)
    shares = np.zeros((len(texts), len(log_probabilities)))
    if len(buckets) and len(log_probabilities):
        n_segments = -(-n_trigrams // SEGMENT_TRIGRAMS)
        text_indices = np.repeat(np.arange(len(texts)), n_segments)
        starts = (
            offsets[text_indices]
            + positions_within_runs(n_segments)
            * n_trigrams[text_indices]
            // n_segments[text_indices]
        )
        log_likelihoods = np.array(
            [
                np.add.reduceat(log_probs.take(buckets), starts)
                for log_probs in log_probabilities
            ],
            float,
        )
        likelihoods = np.exp(
            np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -100)
        )
        non_empty = n_trigrams > 0
        shares[non_empty] = _select_languages(
            likelihoods,
            n_segments[non_empty],
            penalty * np.log1p(n_trigrams[non_empty]),
        ).T
    return shares


def _select_languages(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Greedily add languages to each text while its penalised likelihood improves. Output shape is (languages, texts)."""
    initial_shares, _ = _fit_proportions_em(
        likelihoods, n_segments, np.ones((len(likelihoods), len(n_segments)))
    )
    ranks = np.argsort(np.argsort(-initial_shares, axis=0, kind="stable"), axis=0)
    best_shares = np.zeros_like(initial_shares)
    best_scores = np.full(len(n_segments), -np.inf)
    active = np.ones(len(n_segments), bool)
    for top_k in range(1, len(likelihoods) + 1):
        indices = np.flatnonzero(active)
        if not len(indices):
            break
        shares, scores = _fit_proportions_em(
            likelihoods[:, np.repeat(active, n_segments)],
            n_segments[indices],
            ranks[:, indices] < top_k,
        )
        active[indices] = improved = scores - penalties[indices] > best_scores[indices]
        best_shares[:, indices[improved]], best_scores[indices[improved]] = (
            shares[:, improved],
            scores[improved],
        )
    return best_shares


def _fit_proportions_em(
    likelihoods: np.ndarray, n_segments: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``lang_mask`` and return each text's proportions and log likelihood."""
    offsets = lengths_to_offsets(n_segments)[:-1]
    shares = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, n_segments, axis=1)
        evidence = joint.sum(axis=0)
        previous_shares = shares
        shares = np.add.reduceat(joint / evidence, offsets, axis=1) / n_segments
        if np.array_equal(previous_shares, shares):
            break
    return shares, np.add.reduceat(np.log(evidence), offsets)
