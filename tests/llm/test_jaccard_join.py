"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nutrilake.llm import jaccard_links
from nutrilake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from nutrilake.llm.prefix_signatures import SimilarityConfig, prefix_signatures
from tests.by_hand import connected_components
from tests.llm.corpus import make_parquet_df, with_clashing_columns, words
from tests.support import assert_same_rows, physical_plan


def shingles(text: str, size: int) -> set:
    tokens = re.findall(rb"\S+", text.encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    }


def brute_force_clusters(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = connected_components([*edges, *zip(range(len(texts)))])
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component), len(component))
        for component in components
        for doc_id in component
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    result = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["x"], ["y"], [f"z{rng.random()}"]]
        )
    return result


def make_near_duplicate_texts() -> list[str]:
    """Generate texts by editing earlier ones, so many pairs fall just above or below the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([8, 15, 40, 66, 70, 135]):
        variants = [words(seed, length)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(1, 1 + length // 25)
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.integers(1, 150),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_a_signature_within_both_size_bounds(
    intersection_size, percent, rng
):
    similarity = SimilarityConfig(percent=percent, class_limits=(2, 5))
    difference_size = intersection_size * 100 // percent - intersection_size
    token_counts = {
        rng.getrandbits(63): rng.choice([2, 3, 4, 6, 7, 9])
        for _ in range(intersection_size + difference_size)
    }
    tokens = list(token_counts)
    split_index = rng.randint(0, difference_size)
    left = tokens[split_index:]
    right = tokens[:split_index] + tokens[difference_size:]

    def get_size_bounds(set_tokens: list[int]) -> dict[int, int]:
        sorted_tokens = sorted(
            set_tokens, key=lambda token: (token_counts[token], token)
        )
        return prefix_signatures(
            len(set_tokens),
            sorted_tokens,
            [token_counts[token] for token in sorted_tokens],
            similarity,
        )

    left_bounds = get_size_bounds(left)
    right_bounds = get_size_bounds(right)
    assert any(
        left_bounds[signature] >= len(right) and right_bounds[signature] >= len(left)
        for signature in left_bounds.keys() & right_bounds
    )


def test_indexes_rare_tokens_individually_and_frequent_tokens_only_in_combinations():
    tokens = random.Random(2).sample(range(1 << 40), 100)
    assert (
        list(prefix_signatures(100, tokens, [2] * 100, SimilarityConfig()))
        == tokens[:21]
    )
    assert (
        prefix_signatures(100, tokens, [1000] * 100, SimilarityConfig())
        .keys()
        .isdisjoint(tokens)
    )


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig()),
        ("spark", SimilarityConfig(3, 70, (3, 20))),
        ("large_spark", SimilarityConfig(class_limits=(4, 25))),
    ],
)
def test_components_match_brute_force(request, monkeypatch, session, similarity):
    monkeypatch.setattr(jaccard_links, "BLOCK_SETS", 4)
    texts = make_near_duplicate_texts()
    result_df = jaccard_components(
        make_parquet_df(request.getfixturevalue(session), enumerate(texts)), similarity
    )
    assert_same_rows(result_df, brute_force_clusters(texts, similarity))


def test_large_near_duplicate_cluster_requires_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard_links._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard_links, "_verified", verified_spy)
    rng = random.Random(3)
    original = words("copied", 200)
    docs_df = make_parquet_df(
        spark,
        enumerate(" ".join(apply_random_edits(rng, original, 2)) for _ in range(1500)),
    )
    assert_same_rows(
        jaccard_components(docs_df).select("component_id", "component_size").distinct(),
        [(0, 1500)],
    )
    assert sum(pair_counts) < 10 * 1500


def test_prunes_candidate_pairs_between_outliers_and_large_cluster(spark, monkeypatch):
    pair_counts = []
    original_routes = jaccard_links._routes

    def routes_spy(*args):
        buckets_df = (
            original_routes(*args)
            .select("signature", "shelf", "visitors", "shelved")
            .distinct()
        )
        pair_counts.extend(
            bucket.visitors * bucket.shelved for bucket in buckets_df.collect()
        )
        return original_routes(*args)

    monkeypatch.setattr(jaccard_links, "_routes", routes_spy)
    rng = random.Random(4)
    original = words("copied", 150)
    docs_df = make_parquet_df(
        spark,
        enumerate(
            " ".join(apply_random_edits(rng, original, n % 7)) for n in range(3000)
        ),
    )
    outlier_count = jaccard_components(docs_df).filter("component_id > 0").count()
    assert outlier_count > 500
    assert sum(pair_counts) < outlier_count * (3000 - outlier_count)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_doc_tokens = [f"w{n}" for n in range(150_000)]
    threshold_tokens = [f"v{n}" for n in range(44)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "one two"),
            (5, "ONE\ttwo"),
            (6, "two one"),
            (7, "É"),
            (8, "é"),
        ],
        *[(9, "a b c d e f")] * 2,
        *[
            (None, "a b c d e  f"),
            (None, "nameless"),
            (10, "reused id"),
            (10, "with another text"),
        ],
        *[(11, " ".join(long_doc_tokens)), (12, " ".join(long_doc_tokens[500:]))],
        *[
            (13, " ".join(threshold_tokens)),
            (14, " ".join(threshold_tokens[:36])),
            (15, " ".join(threshold_tokens[9:])),
        ],
    ]
    return with_clashing_columns(make_parquet_df(spark, rows))


def test_handles_edge_case_rows_and_exact_threshold(odd_docs):
    expected = [
        *[(1, 0, 1, 1), (2, 0, 2, 1), (3, 0, 3, 1), (4, 1, 4, 2), (5, 1, 4, 2)],
        *[(6, 1, 6, 1), (7, 1, 7, 1), (8, 1, 8, 1)],
        *[
            (9, 2, 9, 3),
            (9, 2, 9, 3),
            (None, 2, 9, 3),
            (None, 1, None, 1),
            (10, 1, 10, 1),
            (10, 1, 10, 1),
        ],
        *[
            (11, 149_996, 11, 2),
            (12, 149_496, 11, 2),
            (13, 40, 13, 2),
            (14, 32, 13, 2),
            (15, 31, 15, 1),
        ],
    ]
    assert_same_rows(jaccard_components(odd_docs), expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 2, 3, 4, 6, 7, 8, 9, None, 10, 10, 11, 13, 15]),
    )


def test_deduplication_does_not_shuffle_retained_texts(spark):
    deduplicated_df = drop_near_duplicates(
        make_parquet_df(
            spark, [(1, "one text"), (2, "One text"), (3, "another"), (4, None)]
        )
    )
    assert "Exchange hashpartitioning" not in physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, [(1, "one text"), (3, "another"), (4, None)])


def test_handles_empty_input(spark):
    assert jaccard_components(make_parquet_df(spark, [])).collect() == []
