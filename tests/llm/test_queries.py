"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nutrilake.llm import queries
from nutrilake.specs import load_spec_sql
from tests.llm.corpus import generate_prose, make_parquet_df, with_clashing_columns
from tests.llm.test_packing import plain_ids
from tests.support import assert_matches_sql, assert_same_rows, sql_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize("query", [queries.jaccard_join, queries.site_line_dedup])
def test_query_matches_sql_spec(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_spec_sql(query.__name__)
    )


@pytest.mark.parametrize(
    ("query", "truth", "right", "fold", "folds"),
    [
        (queries.pairwise_quality, "labels", "predicted = quality", 2, 4),
        (queries.language_mixture, "documents", "lang_pred = lang", 1, 3),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, truth, right, fold, folds):
    result = query(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, truth), "doc_id"
    )
    rows = result.selectExpr("doc_id", "held_out", f"{right} AS right").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    correct_flags = [row.right for row in rows if row.held_out]
    assert sum(correct_flags) >= 0.97 * len(correct_flags) > 0


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    normalize_whitespace = r"regexp_replace({}.text, '\s+', ' ', 'g')".format
    expected_sql = f"SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains({normalize_whitespace('d')}, {normalize_whitespace('b')})"
    contaminated_docs = queries.benchmark_decontamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert_same_rows(
        contaminated_docs.select("doc_id"), sql_rows(sample_dir, expected_sql)
    )


def test_license_scan_flags_documents_with_license_phrases(spark, sample_dir):
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licensed under|MIT License|rights res')"
    licensed_docs = queries.license_scan(spark, sample_dir).filter(
        "license IS NOT NULL"
    )
    assert_same_rows(licensed_docs.select("doc_id"), sql_rows(sample_dir, expected_sql))


def test_packed_piece_checksums_match_token_ids(spark, sample_dir):
    ids_by_doc = {
        doc_id: plain_ids(text, 2)
        for doc_id, text in sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = queries.differencing_packing(spark, sample_dir).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(ids_by_doc[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        for p in pieces
    )
    token_count = sum(piece.length for piece in pieces)
    assert (
        token_count
        == sum(map(len, ids_by_doc.values())) / 4
        > 0.97 * 4096 * len({piece.sequence_id for piece in pieces})
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: the first 60 documents are clean except for a footer; the rest must be filtered out."""
    corpus_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_prose("item", 30)
    texts = [f"{generate_prose(n, 150)}\nMade by hand." for n in range(60)]
    low_quality_texts = [
        generate_prose(-n, 150).replace(" ", "### ") for n in range(20)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *low_quality_texts,
                None,
                "",
                texts[1],
                f"Bako {texts[2]}",
                f"{generate_prose('leak', 120)} {benchmark_text}",
            ]
        )
    ]
    rows += [(3, texts[3]), (None, texts[4])]
    docs = make_parquet_df(
        spark,
        [
            (doc_id, text, None, "site", text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )
    with_clashing_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = make_parquet_df(
        spark, [(n, int(n < 60)) for n in range(30, 75)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_parquet_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_packed_output_reflects_all_pipeline_stages(spark, planted_dir):
    packed = corpus_pipeline.run(spark, planted_dir).select(
        "doc_id", F.hex("token_ids")
    )
    assert_same_rows(
        packed,
        [(n, plain_ids(generate_prose(n, 150), 2).hex().upper()) for n in range(60)],
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [65, 87, 83, 86])),
)
def test_filter_stage_handles_edge_cases_and_returns_document_schema(
    spark, planted_dir, stage, rows
):
    docs = queries.read_documents(spark, planted_dir)
    result = stage(spark, docs, planted_dir)
    assert result.dtypes == make_parquet_df(spark, [], DOCUMENTS_SCHEMA).dtypes
    assert len(result.collect()) == rows


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, planted_dir, stage):
    assert (
        stage(
            spark, make_parquet_df(spark, [], DOCUMENTS_SCHEMA), planted_dir
        ).collect()
        == []
    )
