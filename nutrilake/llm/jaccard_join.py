"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Identical texts are deduplicated first. A prefilter on a quarter of the shingles then proves that most texts have no
match, so only the remainder are indexed and compared by ``jaccard_links``. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    unhex,
)

from nutrilake.llm.jaccard_links import find_component_roots
from nutrilake.llm.joins import (
    stage_compacted,
    doc_key,
    join_uniform_keys,
    join_texts,
    wrap_with_doc_key,
    staged,
    stage_with_cleanup,
)
from nutrilake.llm.prefix_signatures import SimilarityConfig
from nutrilake.llm.words import Words, to_list_array, make_text_udf
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise

# The prefilter counts hashes below this limit (the lowest quarter of the range) across the whole corpus.
_PROBE_LIMIT = -(1 << 62)


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size has one shingle.
    The component id is the smallest id in the connected component, and the size is its row count. A text that is null
    or has no words has no shingles and forms its own component. Matching uses only the text, so duplicate rows get the
    same result. The component id is null only if all ids in the component are null.
    """
    return _assign_components(docs, similarity).select(
        "doc_key.doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each component, preserving all columns.

    The join table lists only documents with rows to drop, which avoids shuffling the texts of the others.
    """
    status_df = summarise(
        _assign_components(docs, similarity),
        ["doc_key"],
        leads="bool_or(doc_key = leader)",
        copies="count(*)",
    )
    duplicates_df = stage_compacted(
        status_df.filter("copies > 1 OR NOT leads"), "surplus"
    )
    deduped_df = join_texts(wrap_with_doc_key(docs), duplicates_df, "left_anti")
    if not (leaders_df := duplicates_df.filter("leads")).isEmpty():
        deduped_df = deduped_df.unionByName(
            join_texts(wrap_with_doc_key(docs), leaders_df, "left_semi").dropDuplicates(
                ["doc_key"]
            )
        )
    return deduped_df.select("row.*")


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    clusters_df = stage_with_cleanup(
        docs.sparkSession,
        "text-groups",
        lambda: _cluster_distinct_texts(docs, similarity),
    )
    joined_df = lookup_join(
        stage_compacted(docs.select(doc_key(), _text_digest()), "digests"),
        clusters_df,
        ["digest"],
    )
    leader = coalesce("leader", "doc_key")
    component_cols = {"leader": leader, "component_id": leader["doc_id"]}
    return joined_df.withColumns(component_cols).fillna(
        {"n_shingles": 0, "component_size": 1}
    )


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles``, ``leader`` and ``component_size`` per text ``digest``, skipping texts without words."""
    texts_df = stage_with_cleanup(
        docs.sparkSession, "texts", lambda: _prefilter_texts(docs, similarity)
    )
    linkable_df = stage_compacted(
        texts_df.filter("linkable").select("doc_key", "node"), "linkable"
    )
    candidates_df = join_texts(
        docs.select(doc_key(), "text"), linkable_df
    ).dropDuplicates(["doc_key"])
    shingle_udf = make_text_udf(
        partial(_shingles, words=similarity.shingle_words), "array<bigint>"
    )
    roots_df = find_component_roots(
        staged(
            candidates_df.select("node", shingle_udf("text").alias("tokens")), "sets"
        ),
        similarity,
    )

    nodes_df = join_uniform_keys(texts_df, roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components_df = summarise(
        nodes_df,
        ["root"],
        leader="min(doc_key)",
        component_size="sum(copies)",
        texts="count(*)",
    )
    return lookup_join(
        nodes_df,
        stage_compacted(components_df.filter("texts > 1"), "components"),
        ["root"],
        typical=roots_df,
    ).selectExpr(
        "digest",
        "n_shingles",
        "coalesce(leader, doc_key) AS leader",
        "coalesce(component_size, copies) component_size",
    )


def _prefilter_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a ``node`` id, the smallest ``doc_key`` and a ``linkable`` flag for each distinct text with words.

    A text is not linkable if its sampled shingles alone include too many corpus-unique ones to meet the threshold.
    """
    probe_udf = make_text_udf(
        partial(_probe_shingles, words=similarity.shingle_words),
        "struct<n_shingles: long, probes: array<long>>",
    )
    probed_df = docs.select(
        doc_key(), _text_digest(), probe_udf("text").alias("set")
    ).filter("set.n_shingles > 0")
    distinct_df = summarise(
        probed_df,
        ["digest"],
        doc_key="min(doc_key)",
        copies="count(*)",
        set="first(set)",
    )
    nodes_df = distinct_df.select(
        "digest",
        "doc_key",
        "copies",
        "set.*",
        monotonically_increasing_id().alias("node"),
    )
    texts_df = staged(nodes_df, "probes")

    tokens_df = texts_df.select("node", explode("probes").alias("token"))
    unshared_df = summarise(
        tokens_df, ["token"], node="min(node)", uses="count(*)"
    ).filter("uses = 1")
    counts_df = texts_df.drop("probes").join(
        summarise(unshared_df, ["node"], unshared="count(*)"), "node", "left"
    )
    return counts_df.withColumn(
        "linkable",
        expr(f"nvl(unshared, 0) * 100 <= n_shingles * {100 - similarity.percent}"),
    )


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.between_blanks(pc.ascii_lower(texts)).distinct_ngrams(words)


def _shingles(texts: pa.Array, words: int) -> pa.Array:
    shingles, text_indices = _distinct_shingles(texts, words)
    return to_list_array(text_indices, len(texts), shingles)


def _probe_shingles(texts: pa.Array, words: int) -> pa.Array:
    shingles, text_indices = _distinct_shingles(texts, words)
    is_probe = shingles < _PROBE_LIMIT
    columns = [
        np.bincount(text_indices, minlength=len(texts)),
        to_list_array(text_indices[is_probe], len(texts), shingles[is_probe]),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "probes"])
