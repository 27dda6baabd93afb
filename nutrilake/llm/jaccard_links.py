"""Find connected components of similar token sets without enumerating all pairs in a near-duplicate cluster.

Sets that share a signature form a bucket. Each set is first verified against one hub per bucket, which connects most of
a cluster with a linear number of comparisons. Every pair that shares a bucket but not yet a component is then checked,
so no edge between components is missed. Overlap bounds prune most of these pairs inside the join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nutrilake.llm.joins import (
    stage_compacted,
    join_skewed_keys,
    join_uniform_keys,
    staged,
    stage_with_cleanup,
)
from nutrilake.llm.prefix_signatures import SimilarityConfig, prefix_signatures
from nutrilake.operators.components import connected_components
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise

# The join on a large same-size group within a bucket is split into blocks of about this many sets per side.
BLOCK_SETS = 1024
_BITMAP_WORDS = 8
_ENTRY_FIELDS = ["signature", "reach"]


def find_component_roots(sets_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``sets_df`` is a staged table of distinct ``node`` ids, each with an array of distinct ``tokens``.
    """
    indexed = stage_with_cleanup(
        sets_df.sparkSession,
        "indexed-sets",
        lambda: _build_prefix_index(sets_df, similarity),
    )
    roots_df = connected_components(_verified(_hub_pairs(indexed), indexed, similarity))
    new_edges_df = staged(
        _verified(
            _remaining_candidate_pairs(indexed, roots_df, similarity),
            indexed,
            similarity,
        ),
        "further-links",
    )
    if not new_edges_df.isEmpty():
        roots_df = connected_components(roots_df.unionByName(new_edges_df))
    return roots_df.withColumnRenamed("parent", "root")


def _build_prefix_index(sets_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``size``, ``shared`` tokens, ``entries`` and ``bitmap`` for sets with enough shared tokens to match."""
    tokens_df = sets_df.select(
        "node", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    counts_df = stage_compacted(
        summarise(tokens_df, ["token"], uses="count(*)").filter("uses > 1"),
        "token-counts",
    )
    joined_df = join_skewed_keys(tokens_df, counts_df, "token", "uses")
    shared_df = summarise(
        joined_df,
        ["node", "size"],
        shared="collect_list(token)",
        uses="collect_list(uses)",
    )
    index_type = "struct<entries: array<struct<signature: bigint, reach: int>>, bitmap: array<bigint>>"
    index_udf = arrow_udf(
        partial(_index_sets, similarity=similarity), index_type
    ).asNondeterministic()
    linkable_df = shared_df.filter(
        F.size("shared") * 100.0 >= col("size") * float(similarity.percent)
    )
    return linkable_df.withColumn("index", index_udf("size", "shared", "uses")).select(
        "node", "size", "shared", "index.*"
    )


def _index_sets(sizes, shared, uses, similarity):
    """Compute each set's prefix signatures and a parity bitmap in which each shared token toggles one bit."""
    entries, bitmaps = [], []
    for size, tokens, counts in zip(sizes.to_pylist(), shared, uses):
        tokens = tokens.values.to_numpy()
        counts = counts.values.to_numpy()
        order = np.lexsort((tokens, counts))
        size_bounds = prefix_signatures(
            size, tokens[order].tolist(), counts[order].tolist(), similarity
        )
        columns = [
            pa.array(size_bounds.keys(), pa.int64()),
            pa.array(size_bounds.values(), pa.int32()),
        ]
        entries.append(
            pa.ListArray.from_arrays(
                [0, len(size_bounds)],
                pa.StructArray.from_arrays(columns, _ENTRY_FIELDS),
            )
        )
        bit_counts = np.bincount(
            (tokens >> 8) % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS
        )
        bitmaps.append(np.packbits(bit_counts % 2).view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(entries), pa.array(bitmaps)], ["entries", "bitmap"]
    )


def _hub_pairs(indexed: DataFrame) -> DataFrame:
    """Pair each set with the hub of each of its buckets. The hub is the set with the most overlap slack."""
    entries = indexed.select("node", "size", inline("entries"))
    hub_expr = "min(struct(size - reach AS strain, node, size, reach))"
    buckets_df = stage_compacted(
        summarise(entries, ["signature"], members="count(*)", hub=hub_expr).filter(
            "members > 1"
        ),
        "hubs",
    )
    joined_df = join_skewed_keys(entries, buckets_df, "signature", "members")
    candidates_df = joined_df.filter(
        "node != hub.node AND size <= hub.reach AND hub.size <= reach"
    )
    return _distinct_pairs(candidates_df, "node", "hub.node")


def _remaining_candidate_pairs(
    indexed: DataFrame, roots_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that share a bucket but not a component and pass the size and bitmap filters."""
    nodes_df = join_uniform_keys(indexed, roots_df, "node", "left").selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "size",
        "size - size(shared) AS unshared",
        "bitmap",
        "entries",
    )
    entries = (
        staged(nodes_df, "rooted-sets").select("*", inline("entries")).drop("entries")
    )
    mixed = join_skewed_keys(
        entries,
        stage_compacted(_multi_component_buckets(entries), "mixed-buckets"),
        "signature",
        "members",
    )
    mixed = stage_compacted(
        mixed.filter("reach >= least_size AND size <= most_reach"), "mixed-entries"
    )

    # In any cross-component pair, at least one set is outside the bucket's largest component.
    outsiders = mixed.filter("root != main_root")
    routes_df = staged(_routes(outsiders, mixed), "routes")
    size_groups_df = routes_df.selectExpr(
        "signature", "shelf AS size", "shelf", "visitors", "shelved"
    ).distinct()
    (row_block, all_row_blocks), (col_block, all_col_blocks) = _assign_blocks(
        "visitors"
    ), _assign_blocks("shelved")
    left_df = lookup_join(
        outsiders, routes_df, ["signature", "size", "reach"], "inner"
    ).withColumn("row", row_block)
    right_df = lookup_join(
        mixed, size_groups_df, ["signature", "size"], "inner"
    ).withColumn("column", col_block)
    pairs = (
        left_df.withColumn("column", all_col_blocks)
        .alias("a")
        .join(
            right_df.withColumn("row", all_row_blocks).alias("b"),
            ["signature", "shelf", "row", "column"],
        )
    )
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    candidates_df = pairs.filter(
        f"""a.size <= b.reach AND b.size <= a.reach AND (b.root = b.main_root OR a.root < b.root)
        AND (a.unshared + b.unshared + {hamming_distance}) * {100 + similarity.percent}L
            <= (a.size + b.size) * {100 - similarity.percent}L"""
    )
    return _distinct_pairs(candidates_df, "a.node", "b.node")


def _multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets that span multiple components, skipping two-set buckets already covered by the hub pass."""
    components_df = summarise(
        entries,
        ["signature", "root"],
        part="count(*)",
        size="min(size)",
        reach="max(reach)",
    )
    buckets_df = summarise(
        components_df,
        ["signature"],
        members="sum(part)",
        outsiders="sum(part) - max(part)",
        main_root="max(struct(part, root)).root",
        least_size="min(size)",
        most_reach="max(reach)",
    )
    return buckets_df.filter(
        "members > 2 AND outsiders > 0 AND least_size <= most_reach"
    )


def _routes(outsiders: DataFrame, mixed: DataFrame) -> DataFrame:
    """Map each ``size`` and ``reach`` in ``outsiders`` to compatible size groups, with row counts for both join sides.

    A size group (``shelf``) holds a bucket's sets of one size. A set too dissimilar to the hub can usually match only
    smaller sets, so it skips the size groups that contain most of a large cluster.
    """
    outsider_counts_df = summarise(
        outsiders, ["signature", "size", "reach"], alike="count(*)"
    )
    targets_df = mixed.withColumnRenamed("size", "shelf")
    size_groups_df = summarise(
        targets_df, ["signature", "shelf"], shelved="count(*)", shelf_reach="max(reach)"
    )
    routes_df = outsider_counts_df.join(size_groups_df, "signature").filter(
        "shelf <= reach AND size <= shelf_reach"
    )
    outsider_total_expr = "sum(alike) OVER (PARTITION BY signature, shelf) AS visitors"
    return routes_df.selectExpr(
        "signature", "size", "reach", "shelf", "shelved", outsider_total_expr
    )


def _assign_blocks(count_col: str) -> tuple[Column, Column]:
    """Return a set's hashed block id and an exploded column of all block ids. ``count_col`` holds the set count."""
    n_blocks = ceil(col(count_col) / BLOCK_SETS)
    return pmod(xxhash64("node"), n_blocks), explode(
        sequence(lit(0).cast("bigint"), n_blocks - 1)
    )


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        greatest(left_col, right_col).alias("node"),
        least(left_col, right_col).alias("parent"),
    ).distinct()


def _verified(
    pairs: DataFrame, indexed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``parent``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = staged(pairs, "candidates")
    if pairs.isEmpty():
        return pairs
    sets_df = indexed.select("node", "size", "shared")
    left_df = lookup_join(pairs, sets_df, ["node"], "inner")
    joined_df = lookup_join(
        left_df,
        sets_df.toDF("parent", "parent_size", "parent_shared"),
        ["parent"],
        "inner",
        typical=pairs,
    )
    overlap = "size(array_intersect(shared, parent_shared))"
    percent = similarity.percent
    return joined_df.filter(
        f"{overlap} * {100 + percent}L >= (size + parent_size) * {percent}L"
    ).select("node", "parent")
