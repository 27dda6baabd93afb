"""Test mixed-language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import pytest

from nutrilake.llm.language_mixture import identify_languages, train_language_model
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 400, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 4)
    ]
    edge_case_rows = [
        (20, None, "dd"),
        (21, "123", "ee"),
        (None, generate_prose(1, 50), None),
    ]
    return train_language_model(
        with_clashing_columns(
            make_parquet_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def test_training_ignores_unlabelled_and_non_alphabetic_rows(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_identifies_single_language_for_monolingual_text(spark, model):
    labels = list(enumerate(["aa", "bb", "cc"] * 20))
    docs_df = make_parquet_df(
        spark, [(n, generate_prose(f"new {n}", 2 + 7 * n, lang)) for n, lang in labels]
    )
    assert_same_rows(
        identify_languages(docs_df, model),
        [(n, lang, 1.0, [(lang, 1.0)]) for n, lang in labels],
    )


def test_proportions_match_letter_byte_counts_across_entire_long_text(spark, model):
    texts_by_lang = {
        "aa": generate_prose(1, 30_000),
        "cc": generate_prose(2, 10_000, "cc"),
        "bb": generate_prose(3, 90_000, "bb"),
    }
    letter_byte_counts = {
        lang: len("".join(filter(str.isalpha, text)).encode())
        for lang, text in texts_by_lang.items()
    }
    row = identify_languages(
        make_parquet_df(spark, [(1, " ".join(texts_by_lang.values()))]), model
    ).first()
    assert [entry.lang for entry in row.languages] == ["bb", "aa", "cc"]
    assert dict(row.languages) == pytest.approx(
        {
            lang: n / sum(letter_byte_counts.values())
            for lang, n in letter_byte_counts.items()
        },
        0.01,
    )


def test_penalty_controls_detection_of_short_second_language_span(spark, model):
    docs_df = make_parquet_df(
        spark, [(1, f"{generate_prose(1, 200)} {generate_prose(2, 20, 'bb')}")]
    )
    assert len(identify_languages(docs_df, model).first().languages) == 2
    assert len(identify_languages(docs_df, model, penalty=500).first().languages) == 1


def test_handles_edge_case_rows(spark, model):
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 + 3 €"), (None, "\N{BABY}")]
    result_df = identify_languages(
        with_clashing_columns(
            make_parquet_df(spark, [*non_alphabetic_rows, *[(4, "BAKO")] * 2])
        ),
        model,
    )
    assert_same_rows(
        result_df,
        [
            *[(doc_id, "und", 0.0, []) for doc_id, _ in non_alphabetic_rows],
            *[(4, "aa", 1.0, [("aa", 1.0)])] * 2,
        ],
    )


def test_breaks_ties_by_language_name(spark):
    tied_df = make_parquet_df(
        spark, [(1, "same words", "y"), (2, "same words", "x")], LABELLED_SCHEMA
    )
    assert (
        collect_by_doc_id(identify_languages(tied_df, train_language_model(tied_df)))[
            1
        ].lang_pred
        == "x"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_parquet_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    assert_same_rows(
        identify_languages(
            make_parquet_df(spark, [(1, "bako")]), train_language_model(empty_df)
        ),
        [(1, "und", 0.0, [])],
    )
