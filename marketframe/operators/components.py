"""Distributed connected components for graphs too large for a single task.

Large-star and small-star steps alternate until every component is a star rooted at its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each step is a per-node minimum
and a join, so adjacency lists are never collected, and long chains shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.sources.scratch import checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row of their own."""
    star_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    star_edges = checkpoint(star_edges.filter("node != root").distinct())
    while not _is_star_forest(star_edges):
        star_edges = checkpoint(_small_star(_large_star(star_edges)))
    return star_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's minimum neighbour, if it has a smaller one."""
    root_min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(root_min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min_neighbour = edges.join(_get_min_neighbours(edges), "node")
    return with_min_neighbour.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    vertex_stats = endpoints.groupBy("vertex").agg(
        F.expr("bool_or(is_leaf) AS is_leaf"), F.expr("count(*) AS degree")
    )
    return vertex_stats.filter("is_leaf AND degree > 1").isEmpty()
