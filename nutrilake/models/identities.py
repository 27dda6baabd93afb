"""Entity resolution for child records duplicated under mistyped IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators.components import connected_components
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise, with_key_hash
from nutrilake.schemas import NINOS
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import read_store


def find_id_typo_links(children: DataFrame) -> DataFrame:
    """Link children with the same sex and birth date whose IDs differ in exactly one character.

    Each ID is exploded into one blocking key per position, with that character removed. All IDs
    in a block match each other, so linking each to the smallest is sufficient. Block size is
    bounded by the size of the alphabet, no matter how many children share a birth date.
    """
    masked = (
        children.dropna(subset=["sexo", "fecha_nacimiento"])
        .filter("_id != ''")
        .repartition("_id")
        .selectExpr(
            "_id AS node",
            "sexo",
            "fecha_nacimiento",
            "explode(sequence(1, length(_id))) AS position",
        )
        .selectExpr(
            "*", "concat(left(node, position - 1), substr(node, position + 1)) AS rest"
        )
    )
    blocking_keys = ["rest", "position", "sexo", "fecha_nacimiento"]
    hashed = with_key_hash(masked, blocking_keys)
    # Nearly all masked IDs are unique, and filtering them out by hash count is much cheaper than a window.
    shared_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count"), "shared"
    )
    parent_sql = (
        f"min(node) OVER (PARTITION BY _key_hash, {', '.join(blocking_keys)}) AS parent"
    )
    return (
        hashed.join(shared_hashes, "_key_hash", "left_semi")
        .selectExpr("node", parent_sql)
        .filter("node != parent")
    )


def resolve_child_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored child to the smallest ID in its connected component of typo links, with the component size."""
    children = read_store(spark, data_dir).read(NINOS)
    aliases = connected_components(find_id_typo_links(children)).selectExpr(
        "node AS nino_id", "parent AS canonical_id"
    )
    sizes = summarise(aliases, ["canonical_id"], identity_size="count(*) + 1")
    linked = lookup_join(aliases, sizes, ["canonical_id"]).unionByName(
        sizes.selectExpr("*", "canonical_id AS nino_id")
    )
    all_children = children.selectExpr("_id AS nino_id").join(linked, "nino_id", "left")
    return all_children.selectExpr(
        "nino_id",
        "coalesce(canonical_id, nino_id) AS canonical_id",
        "coalesce(identity_size, 1) AS identity_size",
    )
