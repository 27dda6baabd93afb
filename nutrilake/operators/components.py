"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, the edge count never grows, and no step collects a whole component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise
from nutrilake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Both input and output edges point from a ``node`` to a smaller ``parent``. The smallest
    node in a component has no row of its own.
    """
    edges = materialize(edges.select("node", "parent"), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return summarise(edges, ["node"], lowest="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    vertices = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, is_child)"
    )
    return (
        summarise(vertices, ["vertex"], unsettled="bool_or(is_child) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )
