"""Turn raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every output except the
last has exactly the ``documents`` columns and is checkpointed to the shared checkpoint directory, so executor loss
never recomputes an earlier stage. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from nutrilake.llm.decontamination import drop_contaminated
from nutrilake.llm.jaccard_join import drop_near_duplicates
from nutrilake.llm.joins import stage_with_cleanup
from nutrilake.llm.packing import pack_sequences, piece_manifest
from nutrilake.llm.pairwise_quality import drop_low_quality
from nutrilake.llm.queries import (
    corpus_encoder,
    train_quality_ranker,
    read_documents,
    read_table,
)
from nutrilake.llm.site_boilerplate import strip_boilerplate

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(
        docs.select(DOCUMENT_COLUMNS), train_quality_ranker(docs, sf_dir)
    )


def strip_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for changed texts. No rows are dropped."""
    stripped_df = strip_boilerplate(docs.select(DOCUMENT_COLUMNS), "source")
    n_chars = when(col("removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return stripped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one lowest-id row per cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty. Return one row per piece with its sequence, offset and token ids."""
    return piece_manifest(pack_sequences(docs, corpus_encoder()), with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_site_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_with_cleanup(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
