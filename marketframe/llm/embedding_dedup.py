"""Near-duplicate detection for embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

Identical vectors are deduplicated before the search. Vectors within half the threshold angle of a common centre
form a clique, so their edges are counted without pairwise comparison, however large the clique is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.linking import (
    group_by_block_pair,
    union_edges,
    with_component_roots,
)
from marketframe.llm.shuffles import reliable_checkpoint, salted_left_join

BUCKET_ROWS = 1024
TILE_ROWS = 256

# Each hash table shuffles a copy of the vectors, so limit the tables per pass to bound disk usage.
TABLES_PER_PASS = 4

# Sample size for finding clique centres. Centres are only an optimization and do not determine the result.
CENTRE_SAMPLE_ROWS = 2048
MIN_SAMPLED_NEIGHBOURS = 16


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: ``n_tables`` hash tables, each keyed by the signs of ``n_bits`` random projections."""

    n_tables: int
    n_bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> LshConfig:
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate`` at the threshold."""
        n_bits = max(math.ceil(math.log2(max(n_vectors, 1) / BUCKET_ROWS)), 2)
        collision_prob = min(
            (1 - math.acos(threshold) / math.pi) ** n_bits, 1 - miss_rate
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), n_bits, seed
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per vector and one column per hash table."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_tables * self.n_bits)
        )
        return (vectors @ planes > 0).reshape(
            len(vectors), self.n_tables, self.n_bits
        ) @ 2 ** np.arange(self.n_bits)


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = 0.9, miss_rate: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is missed with probability ``miss_rate`` regardless of table size, and more similar pairs far less
    often. ``component_id`` is the smallest id in the connected component, and the row with that id is kept.

    Null, empty and zero vectors, and those containing a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors. A row with a null id is
    linked as usual but is never kept and never supplies a component id. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    vector = F.col("embedding")
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        _vector_digest(vector).alias("digest"),
    )
    distinct = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        *map(
            F.expr,
            ("first(vector) AS vector", "count(*) AS copies", "min(vec_id) AS id"),
        )
    )
    nodes = reliable_checkpoint(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )

    lsh = LshConfig.sized_for(nodes.count(), threshold, miss_rate, seed)
    hashed = reliable_checkpoint(_with_lsh_keys(nodes, lsh, threshold))
    edges = reliable_checkpoint(_clique_edges(hashed))
    for first_table in range(0, lsh.n_tables, TABLES_PER_PASS):
        edges = edges.union(
            reliable_checkpoint(
                _find_verified_edges(hashed, lsh, first_table, threshold)
            )
        )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = reliable_checkpoint(
        with_component_roots(nodes.drop("vector"), edges).join(
            degrees.hint("merge"), "node", "left"
        )
    )

    with_min_id = salted_left_join(
        components,
        components.groupBy("root").agg(F.min("id").alias("lowest")),
        "root",
        ["node"],
    )
    digest_labels = with_min_id.selectExpr(
        "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "lowest"
    )
    labelled = salted_left_join(
        rows.drop("vector"), digest_labels, "digest", ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
    )
    return labelled.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), digest)


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and scaled vectors per dimension. Scaling by a power of two is exact and prevents overflow."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _find_dense_centres(nodes: DataFrame, threshold: float) -> list[np.ndarray]:
    sample = (
        nodes.orderBy("digest")
        .limit(CENTRE_SAMPLE_ROWS)
        .select("vector")
        .toArrow()["vector"]
    )
    centres = []
    for _, matrix in _matrices_by_dimension(sample):
        unit_vectors = _l2_normalize(matrix)
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            neighbours := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= MIN_SAMPLED_NEIGHBOURS:
            centres.append(_l2_normalize(unit_vectors[neighbours].sum(axis=0)))
            adjacency[:, neighbours] = False
    return centres


def _with_lsh_keys(nodes: DataFrame, lsh: LshConfig, threshold: float) -> DataFrame:
    centres = _find_dense_centres(nodes, threshold)
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, matrix in _matrices_by_dimension(batch["vector"]):
                unit_vectors = _l2_normalize(matrix)
                clique = np.full(len(indices), -1)
                for clique_id, centre in enumerate(centres):
                    if len(centre) == matrix.shape[1]:
                        clique[
                            (clique < 0) & (unit_vectors @ centre >= clique_threshold)
                        ] = clique_id
                keys = pa.FixedSizeListArray.from_arrays(
                    lsh.keys(matrix).ravel(), lsh.n_tables
                )
                sub_batch = batch.take(indices).append_column(
                    "clique", pa.array(clique, mask=clique < 0)
                )
                yield sub_batch.append_column("keys", keys.cast(pa.list_(pa.int64())))

    node_vectors = nodes.select("node", "copies", "vector")
    return node_vectors.mapInArrow(
        hash_batches, f"{node_vectors.schema.toDDL()}, clique long, keys array<long>"
    )


def _clique_edges(hashed: DataFrame) -> DataFrame:
    members = hashed.filter("clique IS NOT NULL")
    # Safe to broadcast: one row per centre, so at most CENTRE_SAMPLE_ROWS / MIN_SAMPLED_NEIGHBOURS rows.
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("linked"), F.sum("copies").alias("size")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "linked", "size - copies AS n_links"
    )


def _find_verified_edges(
    hashed: DataFrame, lsh: LshConfig, first: int, threshold: float
) -> DataFrame:
    exploded = hashed.selectExpr("*", "posexplode(keys) AS (table, key)")
    bucketed = exploded.filter(
        F.col("table").between(first, first + TABLES_PER_PASS - 1)
    ).selectExpr(
        "node",
        "copies",
        "vector",
        "clique",
        "table",
        "struct(size(vector) AS length, table, key) AS bucket",
    )
    return group_by_block_pair(bucketed, 2 * BUCKET_ROWS).applyInArrow(
        lambda rows: _compare_blocks(rows, lsh, threshold),
        "node long, linked long, n_links long",
    )


def _compare_blocks(rows: pa.Table, lsh: LshConfig, threshold: float) -> pa.Table:
    """Return each linked row's degree in this block pair, plus one edge to its root to preserve connectivity.

    A pair is counted only in the first hash table where it shares a bucket.
    """
    nodes, copies, block, low, high = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    clique = rows["clique"].fill_null(-1).to_numpy()
    [(_, vectors)] = _matrices_by_dimension(rows["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    earlier_keys = lsh.keys(vectors).T[: rows["table"][0].as_py()]
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)

    low_rows = np.flatnonzero(block == low)
    high_rows = np.flatnonzero(block == high)
    for start in range(0, len(low_rows), TILE_ROWS):
        left = low_rows[start : start + TILE_ROWS]
        right = high_rows[start:] if low[0] == high[0] else high_rows
        similarities = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(squared_norms[left, None] * squared_norms[right])
        )
        left_matches, right_matches = np.nonzero(similarities >= threshold)
        src = left[left_matches]
        dst = right[right_matches]
        is_new = ((src < dst) | (low[0] != high[0])) & (
            (clique[src] < 0) | (clique[src] != clique[dst])
        )
        for keys in earlier_keys:
            is_new &= keys[src] != keys[dst]
        src, dst = src[is_new], dst[is_new]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_edges(roots, src, dst)
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "linked": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )
