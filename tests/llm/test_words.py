"""Test word and n-gram hashing against a pure Python reference implementation."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nutrilake.llm.words import Words, slice_by_bytes

TEXTS = st.lists(
    st.none() | st.text("ab\0é\N{NO-BREAK SPACE} \t\n\v", max_size=40),
    min_size=1,
    max_size=6,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_blanks(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_text_boundaries(texts, size):
    hashes, text_indices = Words.between_blanks(
        pa.array(texts, pa.string())
    ).distinct_ngrams(size)
    ngram_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1)) if w}
        for w in map(split, texts)
    ]
    assert text_indices.tolist() == [
        index for index, ngrams in enumerate(ngram_sets) for _ in ngrams
    ]
    assert len(set(hashes)) == len(set().union(*ngram_sets))


def test_long_word_hashes_depend_on_block_order():
    hashes = Words.between_blanks(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa aaaaaaaa\0"])
    ).hashes
    assert len(set(hashes)) == 4


def test_normalised_words_ignore_case_and_punctuation():
    raw_text = "“Él” dijo—¿QUÉ?\N{NO-BREAK SPACE}it’s 2.0"
    words = Words.normalised(pa.array([raw_text, "él dijo qué it s 2 0"]))
    assert words.of_text(0).tolist() == words.of_text(1).tolist()


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * 30, None, "", "x" * 4, "x" * 4, "x" * 4])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 5), slice(5, 6)]
