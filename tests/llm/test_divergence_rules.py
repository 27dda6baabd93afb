"""Test quality rule metrics and distances against pure Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import regex

from nutrilake.llm.divergence_rules import (
    apply_divergence_rules,
    fit_language_references,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
CORPUS = [
    (n, generate_prose(n, 300, lang), lang) for n, lang in enumerate(["aa", "bb"] * 10)
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_references(
        make_parquet_df(
            spark,
            [*CORPUS, (50, None, "aa"), (51, "too few words", None)],
            LABELLED_SCHEMA,
        )
    )


def split(text: str) -> list[str]:
    return re.findall(r"\S+", text, re.ASCII)


def reference_base_metrics(text: str) -> tuple:
    tokens = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(tokens) < 10 or 100 * repeated_word_count > 20 * len(tokens)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def jensen_shannon_distance(counts: list[int], reference_probs: list[float]) -> float:
    observed_probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        sum(
            x * math.log2(2 * x / sum(pair))
            for pair in zip(observed_probs, reference_probs)
            for x in pair
            if x
        )
        / 2
    )


def test_base_metrics_match_reference_on_random_and_edge_case_rows(spark, references):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\v",
        "<é>",
        "\N{BABY}",
        "\N{NO-BREAK SPACE}",
        "\x85",
        "#",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    threshold_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    rows = [
        *enumerate([*texts, None, "", threshold_text, generate_prose(1, 100_000) * 2]),
        *[(None, "x x x x x x")] * 2,
    ]
    result_df = apply_divergence_rules(
        with_clashing_columns(make_parquet_df(spark, rows)), references
    )
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        [(doc_id, *reference_base_metrics(text or "")) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert "Python" not in physical_plan(result_df)


def test_filtering_on_rule_results_does_not_repeat_tokenization(spark, references):
    filtered_df = apply_divergence_rules(
        make_parquet_df(spark, [(1, "text")]), references
    ).filter("kept AND word_distance < 0.2")
    assert physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_references_contain_most_frequent_words_per_language(references):
    assert [reference.lang for reference in references] == ["aa", "bb"]
    word_counts = Counter(
        word for _, text, lang in CORPUS if lang == "bb" for word in split(text)
    )
    ranked_words = sorted(
        (word for word in word_counts if word.isalpha() and word.islower()),
        key=lambda word: (-word_counts[word], word),
    )
    assert references[1].common_words == sorted(ranked_words[:24])
    assert references[1].word_shares[:-1] == pytest.approx(
        [word_counts[word] / 3000 for word in sorted(ranked_words[:24])]
    )
    assert (
        sum(references[1].word_shares)
        == pytest.approx(1)
        == sum(references[1].character_shares)
    )


def test_distances_match_jensen_shannon_reference(spark, references):
    text = generate_prose("probe", 90, "bb") + " 42 <b>!"
    reference = references[1]
    char_class_patterns = [
        r"\p{Lu}",
        r"\p{N}",
        r"[.,;:'-]",
        "[#*$%&|<>]",
        "!",
        r"\s",
        r"\p{Ll}",
    ]
    common_word_counts = [split(text).count(word) for word in reference.common_words]
    row = apply_divergence_rules(
        make_parquet_df(spark, [(1, text)]), references
    ).first()
    assert row.nearest_lang == "bb"
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*common_word_counts, row.n_words - sum(common_word_counts)],
            reference.word_shares,
        )
    )
    char_class_counts = [
        len(regex.findall(pattern, text)) for pattern in char_class_patterns
    ]
    assert row.character_distance == pytest.approx(
        jensen_shannon_distance(char_class_counts, reference.character_shares)
    )


def test_rejects_low_quality_text_unless_too_short_to_evaluate(spark, references):
    rare_words = [word for word in words("rare", 2000) if len(word) > 5]
    accepted_texts = [
        generate_prose("x", 12),
        generate_prose("y", 60, "bb"),
        generate_prose("z", 3000),
        " ".join(rare_words[:20]),
        "1 2 3 4 5 6 7 8 9 0",
    ]
    rejected_texts = [
        generate_prose("x", 200).upper(),
        generate_prose("y", 200).replace(" ", "### "),
        " ".join(rare_words),
        generate_prose("z", 400, "cc"),
    ]
    rows_by_id = collect_by_doc_id(
        apply_divergence_rules(
            make_parquet_df(spark, enumerate(accepted_texts + rejected_texts)),
            references,
        )
    )
    assert not any(row.base_failed for row in rows_by_id.values())
    assert [rows_by_id[n].kept for n in range(9)] == [True] * 5 + [False] * 4


def test_empty_input_yields_no_references_and_base_rules_still_apply(spark):
    empty_df = make_parquet_df(spark, [], LABELLED_SCHEMA)
    assert (
        fit_language_references(empty_df)
        == apply_divergence_rules(empty_df, []).collect()
        == []
    )
    result_df = apply_divergence_rules(
        make_parquet_df(spark, [(1, generate_prose(1, 50)), (2, "short")]), []
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "word_distance"),
        [(1, True, None), (2, False, None)],
    )
