"""Test detection of benchmark items injected into documents. All items and documents are synthetic."""

from __future__ import annotations

import random

from nutrilake.llm import decontamination
from nutrilake.llm.decontamination import (
    ITEMS_PER_BATCH,
    benchmark_overlap,
    drop_contaminated,
)
from nutrilake.llm.joins import staged
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    make_parquet_df,
    with_clashing_columns,
    words,
)
from tests.llm.test_alignment import reference_alignment_score
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
ITEMS = [words(f"item {n}", 20 + 5 * n) for n in range(5)]


def make_benchmark(spark, *extra_rows):
    return make_parquet_df(
        spark, [*enumerate(map(" ".join, ITEMS)), *extra_rows], BENCHMARK_SCHEMA
    )


def test_seeded_search_matches_all_pairs_alignment(any_spark):
    rng, texts = random.Random(1), []
    for n in range(40):
        edited_item = list(ITEMS[n % 5])
        for _ in range(n // 4):
            pos = rng.randrange(len(edited_item))
            edited_item[pos : pos + rng.randrange(2)] = words(
                rng.random(), rng.randrange(3)
            )
        texts.append(
            words(n, rng.randrange(50))
            + edited_item * (n % 8 > 0)
            + words(-n, rng.randrange(50))
        )
    expected = [
        (doc_id, item_id, score / 2 / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(ITEMS)
        if (score := int(reference_alignment_score(item, text)))
        >= 2 * min(max(0.4 * len(item), 8), 13)
    ]
    assert len(expected) >= 30
    result_df = benchmark_overlap(
        make_parquet_df(any_spark, enumerate(map(" ".join, texts))),
        make_benchmark(any_spark),
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )


def test_flags_edited_and_partial_copies_but_not_short_or_reversed_ones(spark):
    item = ITEMS[4]
    edited_item = ["other" if pos % 4 == 3 else word for pos, word in enumerate(item)]
    passages = [
        ", ".join(item).upper(),
        *map(" ".join, [edited_item, item[10:24], item[:6], item[::-1]]),
    ]
    docs_df = make_parquet_df(
        spark,
        [
            (n, f"{generate_prose(n, 100, 'bb')} {text} {generate_prose(-n, 50, 'bb')}")
            for n, text in enumerate(passages)
        ],
    )
    rows_by_id = collect_by_doc_id(benchmark_overlap(docs_df, make_benchmark(spark)))
    assert [rows_by_id[n].contaminated for n in range(5)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert rows_by_id[0].leaks == [(4, 1.0, 100, 140)]


def test_detects_item_present_in_every_document(spark):
    docs_df = make_parquet_df(
        spark, [(n, " ".join([*ITEMS[0], str(n)])) for n in range(300)]
    )
    assert drop_contaminated(docs_df, make_benchmark(spark)).isEmpty()


def test_document_containing_entire_benchmark_is_aligned_in_batches(spark, monkeypatch):
    batch_sizes = []

    def staged_spy(df, label):
        df = staged(df, label)
        if label == "suspects":
            batch_sizes.extend(
                size for (size,) in df.selectExpr("size(items)").collect()
            )
        return df

    monkeypatch.setattr(decontamination, "staged", staged_spy)
    items = [generate_prose(f"item {n}", 20) for n in range(600)]
    docs_df = make_parquet_df(spark, [(1, " ".join(items)), (2, items[7])])
    rows_by_id = collect_by_doc_id(
        benchmark_overlap(
            docs_df, make_parquet_df(spark, enumerate(items), BENCHMARK_SCHEMA)
        )
    )
    assert rows_by_id[1].leaks == [(n, 1.0, 20 * n, 20 * n + 20) for n in range(600)]
    assert rows_by_id[2].leaks == [(7, 1.0, 0, 20)]
    assert len(batch_sizes) == 4
    assert max(batch_sizes) <= ITEMS_PER_BATCH


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = " ".join(ITEMS[0])
    long_text = generate_prose(1, 200_000, "bb")
    clean_rows = [(1, None), (2, ""), (3, "yes"), (None, "no name"), (4, "same id")]
    docs_df = with_clashing_columns(
        make_parquet_df(
            spark,
            [
                *clean_rows,
                (4, leaked_text),
                (4, leaked_text),
                (None, leaked_text),
                (5, f"{long_text} {leaked_text}"),
            ],
        )
    )
    benchmark_df = with_clashing_columns(
        make_benchmark(
            spark, (0, leaked_text), (None, leaked_text), (7, None), (8, ""), (9, "yes")
        )
    )
    assert collect_by_doc_id(benchmark_overlap(docs_df, benchmark_df))[5].leaks == [
        (item_id, 1.0, 200_000, 200_020) for item_id in (None, 0)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        benchmark_overlap(make_parquet_df(spark, []), make_benchmark(spark)).collect()
        == []
    )
    result_df = benchmark_overlap(
        make_parquet_df(spark, [(1, "a b c")]),
        make_parquet_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df, [(1, False, 0.0, [])])
