"""Entry points that run the corpus operators with production settings, given a SparkSession and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from nutrilake.llm.decontamination import benchmark_overlap
from nutrilake.llm.divergence_rules import (
    apply_divergence_rules,
    fit_language_references,
)
from nutrilake.llm.jaccard_join import jaccard_components
from nutrilake.llm.language_mixture import identify_languages, train_language_model
from nutrilake.llm.license_scan import scan_licenses
from nutrilake.llm.packing import pack_sequences, piece_manifest
from nutrilake.llm.pairwise_quality import Ranker, fit_from_labels, score_quality
from nutrilake.llm.sentence_spans import remove_repeated_spans
from nutrilake.llm.site_boilerplate import strip_boilerplate
from nutrilake.llm.tokenizing import Encoder
from nutrilake.operators.sizing import scanned_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
_MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning single-file input for parallelism because it may have only one row group."""
    docs = read_table(spark, data_dir, "documents")
    num_partitions = min(
        scanned_bytes(docs) // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    if num_partitions < 2 or len(docs.inputFiles()) > 1:
        return docs
    return docs.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _quality_held_out() -> Column:
    return _in_fold(2, 4).alias("held_out")


def train_quality_ranker(docs: DataFrame, data_dir: str) -> Ranker:
    """Train the ranker on three quarters of the labels, holding out the rest for evaluation."""
    return fit_from_labels(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~_quality_held_out()),
    )


def corpus_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
        by_word=True,
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    scores = score_quality(docs, train_quality_ranker(docs, data_dir))
    return scores.select(
        "doc_id", _quality_held_out(), "score", "predicted", "strength"
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence of each."""
    return remove_repeated_spans(read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_components(read_documents(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the benchmark items it contains."""
    return benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def differencing_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens and return the piece manifest."""
    return piece_manifest(
        pack_sequences(read_documents(spark, data_dir), corpus_encoder(tokenizer_dir))
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and check them against per-language references fitted on the corpus."""
    docs = read_documents(spark, data_dir)
    return apply_divergence_rules(docs, fit_language_references(docs))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document using a model trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from every document."""
    return strip_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text"), "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the license notices detected in it."""
    return scan_licenses(read_documents(spark, data_dir))
