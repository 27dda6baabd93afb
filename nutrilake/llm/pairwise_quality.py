"""A quality classifier trained on pairwise document preferences and thresholded at a score quantile.

In the Bradley-Terry (1952) model, document A is preferred to document B with probability
``sigmoid(strength_a - strength_b)``. Strengths are linear in the text features, so the weights minimize the logistic
loss on feature differences. Training uses a bounded sample of pairs; scoring and the quantile cover every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    xxhash64,
)

from nutrilake.llm.joins import doc_key, staged, exclude_documents
from nutrilake.llm.quality_features import text_features
from nutrilake.llm.words import limit_text_batches, make_text_udf

PASS_SCORE = 0.7
MAX_LABELLED = 20_000
MAX_PAIRS = 100_000

_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 30
# Strengths are clipped to this magnitude and rounded to two decimals to bound the size of their exact histogram.
_STRENGTH_LIMIT = 200


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model whose offset places the decision boundary at zero strength.

    A ranker without weights is untrained and assigns zero strength to every text.
    """

    weights: tuple[float, ...] = ()
    offset: float = 0.0

    def strength(self, text: str | Column) -> Column:
        """Return the Bradley-Terry strength of the full text, or null if it has no words."""
        weights = np.array(self.weights)
        offset = self.offset

        def compute_strengths(texts: pa.Array) -> pa.Array:
            features, has_words = text_features(texts)
            strengths = features[:, : len(weights)] @ weights + offset
            return pa.array(
                strengths.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT).round(2),
                mask=~has_words,
            )

        return make_text_udf(compute_strengths, "double")(text)


def fit_from_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct (``winner_id``, ``loser_id``) pairs, sampled by hash.

    Pairs are skipped if either id is null or unknown, or if either text has no words.
    """
    pairs = _sample_by_hash(
        preferences.select("winner_id", "loser_id").dropna().distinct(), max_pairs
    )
    ids, features = _collect_features(
        docs, pairs.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
    )
    index_by_id = {doc_id: index for index, doc_id in enumerate(ids)}
    index_pairs = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in pairs.collect()
        if {winner, loser} <= index_by_id.keys()
    ]
    return _fit_ranker(features, *np.array(index_pairs, int).reshape(-1, 2).T)


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_pairs: int = MAX_PAIRS,
) -> Ranker:
    """Fit a ranker on up to ``max_labelled`` (``doc_id``, ``quality``) rows, capping each class at half that limit.

    Each training pair ranks a document of quality 1 above one of quality 0. Null or other labels are ignored, as are
    texts without words. If either class is missing, there are no pairs and an untrained ranker is returned.
    """
    distinct_labels = labels.select("doc_id", "quality").dropna().distinct()
    positives, negatives = (
        _sample_by_hash(
            distinct_labels.filter(col("quality") == label), max_labelled // 2
        )
        for label in (1, 0)
    )
    ids, features = _collect_features(docs, positives.union(negatives))
    winners, losers = (
        np.flatnonzero(np.isin(ids, sample.toArrow()["doc_id"]))
        for sample in (positives, negatives)
    )
    total_pairs = len(winners) * len(losers)
    pair_indices = np.random.default_rng(0).choice(
        total_pairs, min(total_pairs, max_pairs), replace=False
    )
    return _fit_ranker(
        features,
        winners[pair_indices // len(losers)],
        losers[pair_indices % len(losers)],
    )


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1 and ``predicted`` (1 = pass) for each input row.

    The threshold is the ``reject_fraction`` quantile of all strengths, and the score is a logistic function that equals
    0.7 at the threshold. Ties at the threshold pass, so duplicate rows get the same prediction. The default is the
    fraction of the corpus below the ranker's decision boundary. Null texts and texts without words are excluded from
    the quantile and get a null strength and a score of 0.
    """
    return _with_quality_scores(docs, ranker, reject_fraction).select(
        "doc_key.doc_id", "strength", "score", "predicted"
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that pass ``score_quality``, preserving all columns."""
    return exclude_documents(
        docs,
        _with_quality_scores(docs, ranker, reject_fraction).filter("predicted = 0"),
    )


def _with_quality_scores(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None
) -> DataFrame:
    limit_text_batches(docs.sparkSession)
    strengths = staged(
        docs.select(doc_key(), ranker.strength("text").alias("strength")), "strengths"
    )
    # Lower the threshold by half a rounding step so that floating-point error cannot reject a tie.
    margin = col("strength") - (
        _rejection_threshold(strengths, reject_fraction) - 0.005
    )
    score = coalesce(
        1 / (1 + exp(-margin - math.log(PASS_SCORE / (1 - PASS_SCORE)))), lit(0.0)
    )
    return strengths.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def _rejection_threshold(strengths: DataFrame, reject_fraction: float | None) -> float:
    """Return the lowest strength left after dropping the bottom ``reject_fraction``, or all negative values if None."""
    histogram = sorted(strengths.dropna().groupBy("strength").count().collect())
    values, counts = np.array(histogram, float).reshape(-1, 2).T
    num_rejected = (
        counts[values < 0].sum()
        if reject_fraction is None
        else reject_fraction * counts.sum()
    )
    return float(
        np.append(values, _STRENGTH_LIMIT + 1)[
            np.searchsorted(np.cumsum(counts), num_rejected, "right")
        ]
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return staged(
        df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows), "training-rows"
    )


def _collect_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[list[int], np.ndarray]:
    """Collect the sorted ids and features of a bounded document sample to the driver, using one text per id."""

    def serialize_features(texts: pa.Array) -> pa.Array:
        rows = [
            row.tobytes() if has_words else None
            for row, has_words in zip(*text_features(texts))
        ]
        return pa.array(rows, pa.binary())

    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sample.select("doc_id")), "doc_id", "left_semi"
    )
    features = sampled_docs.select(
        "doc_id", make_text_udf(serialize_features, "binary")("text").alias("features")
    )
    rows = sorted(
        features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .dropna()
        .collect()
    )
    return [row.doc_id for row in rows], np.array(
        [np.frombuffer(row.features) for row in rows]
    )


def _fit_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    """Minimize the mean pairwise logistic loss with a ridge penalty, using Newton's method."""
    if not len(winners):
        return Ranker()
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (features[winners] - features[losers]) / scale
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
        neg_gradient = (
            differences.T @ error_probs / len(error_probs) - _RIDGE_PENALTY * weights
        )
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), neg_gradient
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    strengths = features @ (weights / scale)
    boundary = _decision_boundary(
        strengths[np.unique(winners)], strengths[np.unique(losers)]
    )
    return Ranker(tuple((weights / scale).tolist()), -boundary)


def _decision_boundary(
    winner_strengths: np.ndarray, loser_strengths: np.ndarray
) -> float:
    """Return the midpoint that separates winners from losers with the fewest errors, breaking ties by widest gap."""
    values = np.sort(np.concatenate([winner_strengths, loser_strengths]))
    midpoints = (values[1:] + values[:-1]) / 2
    errors = np.searchsorted(np.sort(winner_strengths), midpoints) - np.searchsorted(
        np.sort(loser_strengths), midpoints
    )
    return float(midpoints[np.lexsort((-np.diff(values), errors))[0]])
