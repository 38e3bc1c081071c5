"""Shared utilities for near-duplicate detection: skew-safe pairwise comparison and connected components."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketframe.operators.components import connected_components
from marketframe.operators.partitioning import lookup_join, get_partition_count

BATCHES_PER_CONTRACTION = 64


def group_by_block_pair(df: DataFrame, block_rows: int) -> GroupedData:
    """Group ``df`` (``node``, ``bucket``, ``clique``) so each pair in a bucket is compared in exactly one group.

    Buckets larger than ``block_rows`` are hash-partitioned into blocks. Each group is a block pair, ``low``
    and ``high``, in which the caller compares rows of ``block`` low with rows of block high. Rows that share
    a non-null ``clique`` need no comparison, so a bucket's largest clique is not paired with itself.
    """
    clique_counts = df.groupBy("bucket", "clique").count()
    bucket_stats = clique_counts.groupBy("bucket").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("max(if(clique IS NULL, NULL, struct(count, clique))) AS largest"),
    )
    oversized_buckets = bucket_stats.filter(F.col("n_rows") > block_rows).selectExpr(
        "bucket",
        "largest.clique AS main_clique",
        f"ceil(largest.count / {block_rows}) AS main_blocks",
        f"ceil((n_rows - coalesce(largest.count, 0)) / {block_rows}) AS other_blocks",
    )
    joined_df = lookup_join(df, oversized_buckets, ["bucket"], "left").fillna(
        {"main_blocks": 0, "other_blocks": 1}
    )
    in_main_clique = F.col("clique") == F.col("main_clique")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_clique, F.col("other_blocks") + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, "other_blocks"))
    n_partner_blocks = F.col("other_blocks") + F.when(in_main_clique, 0).otherwise(
        F.col("main_blocks")
    )
    blocked_df = joined_df.select(
        *df.columns, block.alias("block"), n_partner_blocks.alias("partners")
    ).filter("partners > 0")
    replicated_df = blocked_df.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    ).selectExpr(
        *df.columns,
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    # Comparison is CPU-intensive, so set the partition count explicitly to stop AQE from coalescing by size.
    return replicated_df.repartition(
        get_partition_count(df), "bucket", "low", "high"
    ).groupBy("bucket", "low", "high")


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find structure in place. ``roots`` maps each row to the lowest index in its component."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component ``root`` of each ``node``, given ``edges`` (``node``, ``linked``)."""
    rebalanced_edges = edges.select("node", "linked").hint("rebalance", "linked")
    roots = connected_components(
        rebalanced_edges.mapInArrow(_contract_edges, rebalanced_edges.schema),
        "node",
        "linked",
    )
    return nodes.join(roots.hint("merge"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into star graphs, avoiding most distributed connected components iterations."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "linked": nodes[roots]})
