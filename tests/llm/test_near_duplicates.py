"""Tests for SimHash and embedding near-duplicate grouping against all-pairs comparison."""

import math
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from marketframe.llm import embedding_dedup, simhash
from marketframe.llm.embedding_dedup import LshConfig, group_similar_embeddings
from marketframe.llm.linking import group_by_block_pair
from marketframe.llm.simhash import (
    drop_near_duplicates,
    pigeonhole_masks,
    simhash_groups,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    with_conflicting_columns,
)


def reference_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ).tolist() != labels.tolist():
        labels = np.minimum(min_labels, labels)
    return labels.tolist()


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_embeddings_df(spark, vectors, ids=None):
    return spark.createDataFrame(
        list(zip(ids or range(len(vectors)), vectors)),
        "vec_id long, embedding array<double>",
    )


@given(st.sets(st.integers(0, 63), max_size=6))
def test_fingerprints_within_radius_match_under_at_least_one_mask(flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(difference & mask == 0 for mask in pigeonhole_masks(len(flipped_bits)))


@pytest.mark.parametrize(("radius", "bucket_rows"), [(2, 2048), (2, 4), (4, 8)])
def test_simhash_groups_match_brute_force(spark, monkeypatch, radius, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    rng = random.Random(0)
    texts = ["One", "one\x0bTWO", "one two", "É é e", "a b c d"]
    for seed in range(5):
        words = generate_text(seed, 300).split()
        for _ in range(30):
            words[rng.randrange(300)] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    expected = reference_component_labels(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert len(set(expected)) < len(set(fingerprints))
    rows = simhash_groups(documents(spark, texts), radius=radius).collect()
    assert sorted(rows) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in range(len(texts))
    ]


def test_simhash_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_edge_case_results(simhash_groups(docs))
    assert {rows[doc_id][1:] for doc_id in (1, 2, 3)} == {("0" * 16, 1)}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        -9,
        1,
        4,
        5,
        6,
        6,
        None,
    ]
    assert simhash_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bucket_rows", [1024, 20])
def test_embedding_groups_match_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    noise = np.random.default_rng(1).standard_normal
    tight_cluster = noise(16) + 0.2 * noise((150, 16))
    loose_cluster = noise(16) + 0.35 * noise((60, 16))
    random_walk = noise(16) + np.cumsum(0.4 * noise((40, 16)), axis=0)
    vectors = np.concatenate(
        [
            noise((100, 16)),
            tight_cluster,
            loose_cluster,
            random_walk,
            tight_cluster[:1].repeat(30, 0),
            7 * loose_cluster[:5],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = reference_component_labels(adjacency)
    rows = group_similar_embeddings(
        make_embeddings_df(spark, vectors.tolist()), miss_rate=1e-6
    ).collect()
    assert sorted(rows) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(labels)
    ]


def test_embedding_dedup_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    at_threshold = [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]
    extreme = [[1e300, 1e300], [1e-300, 1e-300]]
    df = make_embeddings_df(
        spark,
        invalid_vectors + at_threshold + extreme + [[-1.0]] * 3,
        ids=[*range(17), 16, None],
    )
    rows = collect_by_id(
        group_similar_embeddings(with_conflicting_columns(df), miss_rate=1e-6), "vec_id"
    )
    assert [rows[vec_id][1:] for vec_id in range(12)] == [
        (0, vec_id, True) for vec_id in range(12)
    ]
    assert [rows[vec_id][1:] for vec_id in (13, 15, 16, None)] == [
        (1, 12, False),
        (1, 14, False),
        (2, 16, True),
        (2, 16, False),
    ]
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**9])
def test_pairs_at_threshold_share_lsh_bucket_at_any_table_size(n_vectors):
    bases = np.linalg.qr(np.random.default_rng(2).standard_normal((2000, 64, 2)))[0]
    first = bases[..., 0]
    second = 0.9 * bases[..., 0] + math.sqrt(0.19) * bases[..., 1]
    lsh_config = LshConfig.sized_for(n_vectors, 0.9, 1e-3, seed=0)
    assert (lsh_config.keys(first) == lsh_config.keys(second)).any(
        axis=1
    ).mean() > 0.995


def test_large_clique_is_split_without_self_pairs(spark):
    nodes_df = spark.range(10_000).selectExpr(
        "id AS node", "0 AS bucket", "if(id < 50, NULL, 1) AS clique"
    )
    group_sizes = [
        row["count"] for row in group_by_block_pair(nodes_df, 100).count().collect()
    ]
    assert max(group_sizes) < 200 and sum(group_sizes) < 16_000
