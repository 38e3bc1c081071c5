"""Near-duplicate document detection using SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are compared in tiles using XOR and popcount. Two kinds of tile pair are pruned because they
cannot contain a match: those whose popcounts differ by more than the radius, and those that agree on
none of the masks from ``pigeonhole_masks``. The second rule keeps the cost linear in the corpus size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.arrays import text_slices
from marketframe.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    restore_input_columns,
    join_annotations,
)
from marketframe.llm.linking import (
    group_by_block_pair,
    union_edges,
    with_component_roots,
)
from marketframe.llm.shuffles import reliable_checkpoint, salted_left_join

SHINGLE_SEED = 42

TILE_ROWS = 256
BUCKET_ROWS = 2048


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. The component ID is the
    smallest ``doc_id`` in the connected component, and is null only if all its IDs are null. Null texts and
    texts with no words have a zero fingerprint. Duplicate rows get identical results, and sharing an ID
    does not connect documents.
    """
    fingerprints_df = fingerprints(docs, shingle_words)
    nodes = _group_fingerprints(fingerprints_df, radius)
    component_ids = nodes.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labelled_nodes = salted_left_join(
        nodes.select("node", "root"), component_ids, "root", ["node"]
    )
    labelled_docs = salted_left_join(
        fingerprints_df,
        labelled_nodes.selectExpr("node AS fingerprint", "component_id"),
        "fingerprint",
        DOC_KEY_COLUMNS,
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unchanged input row per ``simhash_groups`` component: the first in corpus order."""
    nodes = _group_fingerprints(fingerprints(docs, shingle_words), radius)
    components = nodes.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_docs").alias("n_docs")
    )
    canonical_docs = join_annotations(
        with_doc_key(docs),
        components.select("first.key_id", "first.key_hash", "n_docs"),
        "inner",
    )
    duplicate_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        F.when(F.col("n_docs") > 1, F.xxhash64(F.col("row").cast("string")))
    )
    return restore_input_columns(
        canonical_docs.withColumn(
            "repeat", F.row_number().over(duplicate_window)
        ).filter("repeat = 1")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document key, ``doc_id`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII
    whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[row_slice], shingle_words)
            for row_slice in text_slices(texts, 2**19)
        ]
        return pa.array(
            np.concatenate([np.empty(0, np.uint64), *chunks]).view(np.int64)
        )

    return reliable_checkpoint(
        with_doc_key(docs).select(
            *DOC_KEY_COLUMNS,
            "doc_id",
            fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint"),
        )
    )


def pigeonhole_masks(radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within Hamming distance ``radius`` match on at least one.

    The bits are split into ``radius + 2`` bands, so at least two bands contain no differing bits.
    """
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be between 0 and 62 bits")
    band_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 2))
        for band in range(radius + 2)
    ]
    return [left | right for left, right in itertools.combinations(band_masks, 2)]


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), np.uint64
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes_per_text = [
        _hash_shingles(text, shingle_words) for text in texts.to_pylist()
    ]
    shingle_counts = np.array([len(hashes) for hashes in hashes_per_text])
    has_words = shingle_counts > 0
    hashes = np.concatenate(hashes_per_text)
    starts = (np.cumsum(shingle_counts) - shingle_counts)[has_words]
    thresholds = shingle_counts[has_words] // 2
    simhashes = np.zeros(len(texts), np.uint64)
    # Count two bit positions per iteration, one in each 32-bit half of the sum.
    for bit in range(32):
        bit_counts = np.add.reduceat(
            hashes >> bit & np.uint64(2**32 + 1), starts
        ).view(np.int64)
        simhashes[has_words] |= (
            (bit_counts % 2**32 > thresholds) + (bit_counts >> 32 > thresholds) * 2**32
        ).view(np.uint64) << bit
    return simhashes


def _group_fingerprints(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint as ``node``, with its ``first`` document, ``n_docs`` and component ``root``."""
    nodes = fingerprints_df.groupBy(F.col("fingerprint").alias("node"))
    nodes = reliable_checkpoint(
        nodes.agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("n_docs"),
        )
    )
    buckets_per_mask = max(math.ceil(nodes.count() / BUCKET_ROWS), 1)
    buckets = [
        F.pmod(F.xxhash64(F.col("node").bitwiseAND(mask)), F.lit(buckets_per_mask))
        + mask_index * buckets_per_mask
        for mask_index, mask in enumerate(
            np.array(pigeonhole_masks(radius), np.uint64).view(np.int64).tolist()
        )
    ]
    bucketed_nodes = nodes.select(
        "node",
        F.lit(None).cast("int").alias("clique"),
        F.explode(F.array(*buckets)).alias("bucket"),
    )
    edges = group_by_block_pair(bucketed_nodes, 2 * BUCKET_ROWS).applyInArrow(
        lambda rows: _spanning_edges(rows, radius), "node long, linked long"
    )
    return reliable_checkpoint(with_component_roots(nodes, edges))


def _spanning_edges(rows: pa.Table, radius: int) -> pa.Table:
    """Compare a pair of blocks and return a spanning forest: at most one edge per row, preserving connectivity."""
    nodes, block, low, high = (
        rows[name].to_numpy() for name in ("node", "block", "low", "high")
    )
    simhashes = nodes.view(np.uint64)
    popcounts = np.bitwise_count(simhashes).astype(np.int64)

    def iter_tiles(row_mask: np.ndarray) -> Iterator[np.ndarray]:
        row_indices = np.flatnonzero(row_mask)[np.argsort(popcounts[row_mask])]
        return (
            row_indices[start : start + TILE_ROWS]
            for start in range(0, len(row_indices), TILE_ROWS)
        )

    if low[0] == high[0]:
        tile_pairs = itertools.combinations_with_replacement(
            iter_tiles(block == low), 2
        )
    else:
        tile_pairs = itertools.product(
            iter_tiles(block == low), iter_tiles(block == high)
        )
    roots = np.arange(len(nodes))
    for left, right in tile_pairs:
        if (
            max(
                popcounts[right[0]] - popcounts[left[-1]],
                popcounts[left[0]] - popcounts[right[-1]],
            )
            <= radius
        ):
            matches = np.flatnonzero(
                np.bitwise_count(simhashes[left, None] ^ simhashes[right]) <= radius
            )
            union_edges(roots, left[matches // len(right)], right[matches % len(right)])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "linked": nodes[roots[is_non_root]]})
