"""Test the pairwise quality classifier's held-out accuracy on synthetic clean and corrupted text."""

from __future__ import annotations

import pytest

from nutrilake.llm.pairwise_quality import (
    Ranker,
    drop_low_quality,
    fit_from_labels,
    fit_from_preferences,
    score_quality,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(f"{word} {word}" for word in text.split()),
]
QUALITY_LABELS = [int(n % 4 > 0) for n in range(400)]
TEXTS = [
    (
        generate_prose(n, 30 + n % 200)
        if is_clean
        else TEXT_CORRUPTIONS[n % 3](generate_prose(n, 30 + n % 200))
    )
    for n, is_clean in enumerate(QUALITY_LABELS)
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(make_parquet_df(spark, enumerate(TEXTS)))


@pytest.fixture(scope="module")
def ranker(spark, docs):
    edge_case_labels = [(None, 1), (1, 1), (300, None), (301, 7), (9999, 0)]
    return fit_from_labels(
        docs,
        make_parquet_df(
            spark, [*enumerate(QUALITY_LABELS[:200]), *edge_case_labels], LABELS_SCHEMA
        ),
    )


def test_classifies_unlabelled_documents_with_consistent_scores(docs, ranker):
    scores = score_quality(docs, ranker)
    assert_same_rows(scores.select("doc_id", "predicted"), enumerate(QUALITY_LABELS))
    assert scores.filter(
        "score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.7)"
    ).isEmpty()


def test_model_fit_from_preferences_ranks_unseen_documents(spark, docs):
    pairs = [
        *[(loser_id + 1, loser_id) for loser_id in range(0, 200, 4)],
        (1, None),
        (1, 9999),
    ]
    model = fit_from_preferences(
        docs, make_parquet_df(spark, pairs, "winner_id bigint, loser_id bigint")
    )
    ranked = (
        score_quality(docs.filter("doc_id >= 200"), model).orderBy("strength").collect()
    )
    assert [QUALITY_LABELS[row.doc_id] for row in ranked] == sorted(
        QUALITY_LABELS[200:]
    )


@pytest.mark.parametrize("share", [0.0, 0.1, 0.6, 1.0])
def test_threshold_is_exact_quantile_and_includes_ties(docs, ranker, share):
    rows = score_quality(docs, ranker, share).collect()
    threshold = [*sorted(row.strength for row in rows), float("inf")][
        int(share * len(rows))
    ]
    assert all(row.predicted == (row.strength >= threshold) for row in rows)


def test_bounded_sample_is_independent_of_partitioning(spark, docs):
    labels = make_parquet_df(spark, enumerate(QUALITY_LABELS), LABELS_SCHEMA)
    assert fit_from_labels(docs, labels, 40) == fit_from_labels(
        docs.repartition(5), labels.repartition(3), 40
    )


def test_handles_edge_case_rows(any_spark, ranker):
    high_quality_rows = [(3, TEXTS[1]), (3, TEXTS[1]), (None, TEXTS[2])]
    low_quality_rows = [
        (1, None),
        (2, " "),
        (3, TEXTS[0]),
        (None, TEXTS[4]),
        (4, TEXTS[1] + " | spam spam" * 100_000),
    ]
    docs = with_clashing_columns(
        make_parquet_df(any_spark, high_quality_rows + low_quality_rows)
    )
    filtered_docs = drop_low_quality(docs, ranker)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(filtered_docs.select("doc_id", "text"), high_quality_rows)
    scores = collect_by_doc_id(score_quality(docs, ranker))
    assert scores[1][1:] == scores[2][1:] == (None, 0.0, 0)


def test_keeps_all_documents_without_training_pairs(spark, docs):
    assert (
        fit_from_labels(docs, make_parquet_df(spark, [(1, 1)], LABELS_SCHEMA))
        == Ranker()
    )
    assert drop_low_quality(docs, Ranker()).count() == len(TEXTS)


def test_handles_empty_input(spark):
    empty_docs = make_parquet_df(spark, [])
    assert (
        score_quality(
            empty_docs,
            fit_from_labels(empty_docs, make_parquet_df(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )
