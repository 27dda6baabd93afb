"""Test sentence span deduplication against a sequential reference implementation on synthetic text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
import pytest

from nutrilake.llm.sentence_spans import SpanConfig, remove_repeated_spans
from nutrilake.llm.words import Words
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s)|(?=\s*\n)|\Z)\s*""", re.ASCII
)


def iter_sentence_spans(sentences: list[tuple], rule: SpanConfig) -> Iterator[tuple]:
    for first in range(len(sentences)):
        start = sum(map(len, sentences[:first]))
        for stop in range(first + 1, len(sentences) + 1):
            span = tuple(sentences[first:stop])
            word_count = sum(map(len, span))
            if word_count >= rule.long_words or (
                len(span) >= rule.sentences and word_count >= rule.min_words
            ):
                yield start, start + word_count, span
                break


def iter_fragments(
    tokens: tuple, spans: list[tuple], rule: SpanConfig
) -> Iterator[tuple]:
    hashes = Words.between_blanks(pa.array([b" ".join(tokens).decode()])).hashes
    for offset in range(len(tokens) - rule.passage_words + 1):
        if not any(
            offset < start and end < offset + rule.passage_words
            for start, end, _ in spans
        ):
            start = min(
                range(offset, offset + rule.passage_words - rule.fragment_words + 1),
                key=hashes.__getitem__,
            )
            yield start, start + rule.fragment_words, tokens[
                start : start + rule.fragment_words
            ]


def reference_deduplicate(texts: list[str], rule: SpanConfig) -> list[str]:
    seen, results = set(), []
    for text in texts:
        sentences = [
            tuple(sentence.encode().lower().split())
            for sentence in SENTENCE_PATTERN.findall(text)
        ]
        spans, removed_indices = list(iter_sentence_spans(sentences, rule)), set()
        for start, end, span in [
            *spans,
            *sorted(set(iter_fragments(sum(sentences, ()), spans, rule))),
        ]:
            removed_indices.update(range(start, end) if span in seen else ())
            seen.add(span)
        parts = re.findall(r"\S+\s*", text, re.ASCII)
        indent = text[: len(text) - len("".join(parts))]
        results.append(
            indent
            + "".join(part for i, part in enumerate(parts) if i not in removed_indices)
        )
    return results


def test_matches_sequential_reference(any_spark):
    rng = random.Random(1)
    terminators = [". ", "!  ", '?" ', "\n", ".\r\n\n", " \n "]
    sentence_pool = [
        " ".join(words(n, rng.choice([1, 3, 8, 30]), "cc")) + rng.choice(terminators)
        for n in range(400)
    ]
    starts_by_doc = [rng.sample(range(400), 3) for _ in range(70)]
    texts = [
        rng.choice(["", " "])
        + "".join(s for i in starts for s in sentence_pool[i : i + 6])
        for starts in starts_by_doc
    ]
    expected = reference_deduplicate(texts, SpanConfig())
    assert 20 < sum(map(str.__ne__, texts, expected)) < 70

    result = collect_by_doc_id(
        remove_repeated_spans(make_parquet_df(any_spark, enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        removed_indices = {
            i for start, end in result[doc_id].removed for i in range(start, end)
        }
        assert (
            result[doc_id].text
            == expected[doc_id]
            == "".join(c for i, c in enumerate(text) if i not in removed_indices)
        )
        assert result[doc_id].removed_chars == len(removed_indices)


def test_keeps_first_passage_occurrence_and_short_common_phrases(spark):
    passage = generate_prose("passage", 60)
    common_phrases = "Yes. No. Thank you. "
    unique_texts = [generate_prose(n, 30) + " " for n in range(3)]
    texts = [
        common_phrases + unique_texts[0] + passage,
        common_phrases + unique_texts[1] + passage.upper() + " " + unique_texts[2],
    ]
    result = remove_repeated_spans(make_parquet_df(spark, enumerate(texts)))
    assert_same_rows(
        result.select("doc_id", "text"),
        [(0, texts[0]), (1, common_phrases + unique_texts[1] + unique_texts[2])],
    )


def test_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(spark):
    rng = random.Random(2)
    punctuation_rates = [0, 0.02, 0.05, 0.1, 0.5] * 20
    passages = [
        [word + "." * (rng.random() < rate) for word in words(n, 50)]
        for n, rate in enumerate(punctuation_rates)
    ]
    texts = [
        " ".join(
            words(rng.random(), rng.randrange(60), lang)
            + passage
            + words(rng.random(), rng.randrange(60), lang)
        )
        for lang in ("bb", "cc")
        for passage in passages
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(make_parquet_df(spark, enumerate(texts)))
    )
    assert [result[n].removed_chars > 0 for n in range(200)] == [False] * 100 + [
        True
    ] * 100
    assert [result[n].text for n in range(200)] == reference_deduplicate(
        texts, SpanConfig()
    )


def test_fully_removes_duplicate_of_very_long_sentence(spark):
    long_sentence = " ".join(words("endless", 100_000))
    result = remove_repeated_spans(
        make_parquet_df(spark, [(1, long_sentence), (2, long_sentence)])
    )
    assert_same_rows(
        result,
        [
            (1, long_sentence, 0, []),
            (2, "", len(long_sentence), [(0, len(long_sentence))]),
        ],
    )


def test_config_rejects_fragment_longer_than_passage():
    with pytest.raises(ValueError, match="fit in a passage"):
        SpanConfig(passage_words=20)


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_prose(1, 40)
    null_id_text = generate_prose(2, 40)
    long_text = generate_prose(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "Same id."),
        (4, null_id_text),
        (None, null_id_text),
    ]
    result = remove_repeated_spans(
        with_clashing_columns(
            make_parquet_df(spark, [*rows, (5, f"{long_text}\n{long_text}")])
        )
    )
    expected = [
        *[(*row, 0) for row in rows[:-1]],
        (None, "", len(null_id_text)),
        (5, f"{long_text}\n", len(long_text)),
    ]
    assert_same_rows(result.drop("removed"), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_parquet_df(spark, [])).collect() == []
