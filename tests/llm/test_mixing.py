"""Tests for source mixing: target sizes, sampled word counts and even interleaving of sources."""

from collections import Counter

import pytest

from marketframe.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    sample_documents,
    summarize_sampled_words,
)
from marketframe.llm.queries import source_mix, build_training_mix
from marketframe.operators import partitioning
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_documents,
    generate_text,
)


def compute_redistributed_targets(sizes):
    """Allocate 150% of the words by cyclic weights 3, 1, 2, capping sources at 2x and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source in weights
                if words_per_weight * weights[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def check_mix(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    targets = compute_redistributed_targets(sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=1)


def test_sample_corpus_mix_meets_targets_and_is_deterministic(spark, medium_dir):
    result = source_mix(spark, medium_dir)
    check_mix(rows := result.collect())
    assert_agrees_with_sql(result, "source_sizes", medium_dir)
    repartitioned_df = spark.read.parquet(
        f"{medium_dir}/documents.parquet"
    ).repartition(7)
    assert sorted(
        summarize_sampled_words(build_training_mix(repartitioned_df)).collect()
    ) == sorted(rows)


def test_interleaves_fixed_size_blocks_in_target_proportions(spark):
    docs = documents(
        spark,
        [generate_text(seed, 10 + seed % 40) for seed in range(400)],
        sources=list("abcd") * 100,
    )
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    segments = mix_sources(
        compute_document_sizes(docs), weights_df, budget=0.9, block_words=16
    ).pieces.collect()
    position_counts = Counter(
        (row.doc_id, row.epoch, row.first_word + i)
        for row in segments
        for i in range(row.n_words)
    )
    assert set(position_counts.values()) == {1}
    block_sizes = Counter()
    for segment in segments:
        block_sizes[segment.slot, segment.source] += segment.n_words
    assert (
        len({slot for slot, _ in block_sizes}) == len(block_sizes)
        and sum(size != 16 for size in block_sizes.values()) <= 3
    )
    schedule = [source for _, source in sorted(block_sizes)]
    for start in range(0, len(schedule) - 100, 10):
        assert all(
            abs(schedule[start : start + 100].count(source) - 100 * weight) <= 4
            for source, weight in weights.items()
        )


def test_mix_is_unchanged_with_skew_handling_and_no_broadcast(
    spark, request, monkeypatch
):
    sources = [
        None if doc_id % 3 == 0 else f"host{doc_id % 70}" for doc_id in range(200)
    ]
    docs = documents(
        spark,
        [generate_text(seed, 1 + seed**2 % 97) for seed in range(200)],
        sources=sources,
    )
    check_mix(rows := summarize_sampled_words(build_training_mix(docs)).collect())
    request.getfixturevalue("everything_hot")
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    assert sorted(
        summarize_sampled_words(build_training_mix(docs)).collect()
    ) == sorted(rows)


def test_skips_invalid_weights_and_caps_sources_when_budget_is_unreachable(spark):
    weights = {
        "a": 1e30,
        "b": 3e25,
        "c": None,
        "d": -1.0,
        "e": float("nan"),
        "f": float("inf"),
        "unknown": 1e30,
    }
    docs = documents(
        spark, [generate_text(seed, 10) for seed in range(7)], sources=list("abcdefg")
    )
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    rows = sorted(
        summarize_sampled_words(
            mix_sources(compute_document_sizes(docs), weights_df)
        ).collect()
    )
    assert [(row.target, row.taken) for row in rows] == [(20, 20)] * 2 + [(0, 0)] * 5


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mix = build_training_mix(docs)
    check_mix(rows := summarize_sampled_words(mix).collect())
    assert len(rows) == docs.count()
    sampled_rows = sample_documents(docs, mix).collect()
    assert [len(row.text.encode().split()) for row in sampled_rows] == [
        row.taken for row in sampled_rows
    ]
    assert sum(row.taken for row in sampled_rows) == sum(row.taken for row in rows)
    assert {row.size for row in sampled_rows} == {"clash"}
    for empty_docs in (documents(spark, []), documents(spark, [None, ""])):
        assert [
            row.taken
            for row in summarize_sampled_words(build_training_mix(empty_docs)).collect()
        ] == [0] * empty_docs.count()
