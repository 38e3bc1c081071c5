"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm import substring_dedup
from marketframe.llm.queries import deduplicated_substrings
from marketframe.llm.substring_dedup import remove_repeated_substrings
from marketframe.llm.suffix_array import (
    build_lcp_array,
    find_duplicate_positions,
    build_suffix_array,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=300
).map(bytes)


def brute_force_dedup(texts, window):
    """Return the retained bytes and the number of removed spans for each text, in input order."""
    seen, results = set(), []
    for data in (text.encode() for text in texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = True
            seen.add(substring)
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(), n_spans)
        )
    return results


def run_substring_dedup(spark, texts, window):
    rows = collect_by_id(remove_repeated_substrings(documents(spark, texts), window))
    return [
        (bytes(rows[doc_id].kept), len(rows[doc_id].removed))
        for doc_id in range(len(texts))
    ]


@settings(deadline=None)
@given(small_alphabet_bytes | st.binary(min_size=1), st.integers(1, 400))
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_lcp_array(data, suffix_array, rank, limit).tolist()
        == np.minimum([0, *lcp_lengths], limit).tolist()
    )


def test_merging_sorted_runs_finds_all_but_first_occurrence():
    runs = [
        ([b"aa", b"cc"], [4, 0]),
        ([b"aa", b"bb", b"dd"], [1, 5, 2]),
        ([b"bb", b"cc", b"zz"], [3, 6, 7]),
    ]
    assert sorted(
        find_duplicate_positions(
            [(np.array(strings), np.array(positions)) for strings, positions in runs]
        )
    ) == [4, 5, 6]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(100, 2**20), (100, 600), (9, 400), (40, 2000)]
)
def test_dedup_matches_brute_force_for_any_shard_size(
    spark, monkeypatch, window, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(window)
    passages = [
        generate_text(seed, size) for seed, size in enumerate([5, 8, 11, 12, 30, 60])
    ]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng.random(), 3)]) for _ in range(6)
        )
        for _ in range(40)
    ]
    texts += [
        texts[3],
        "x" * 99,
        "y" * 100,
        "z" * 101,
        "ab" * 9000,
        "0123456789" * 11,
        "\x00" * 130,
        "é" * 51,
    ]
    texts += ["".join(rng.choices("ab", k=500)), generate_text(77, 14) * 3]
    assert run_substring_dedup(spark, texts, window) == brute_force_dedup(texts, window)


def test_duplicate_must_span_full_window_within_one_document(spark):
    passage = "".join(f"{number:03}-" for number in range(25))
    texts = [passage[:60], passage[60:], passage, f"<{passage[:99]}>", f"[{passage}]"]
    assert run_substring_dedup(spark, texts, 100) == [
        (text.encode(), 0) for text in texts[:4]
    ] + [(b"[]", 1)]


def test_sample_corpus_matches_brute_force(spark, small_dir):
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    result = collect_by_id(deduplicated_substrings(spark, small_dir))
    for doc, (deduped, n_spans) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 100)
    ):
        n_bytes = len(doc.text.encode())
        assert result[doc.doc_id][1:] == (
            n_bytes,
            n_bytes - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )


def test_handles_edge_cases_and_empty_input(spark):
    rows = collect_edge_case_results(
        remove_repeated_substrings(make_edge_case_documents(spark))
    )
    assert all(
        row.removed == [] and len(row.kept) == row.n_bytes for row in rows.values()
    )
    assert rows[1].n_bytes == 0
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_keeps_one_copy_of_shared_passage_with_duplicate_or_null_ids(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    docs = documents(
        spark,
        [f"a{first}", f"b{first}", f"c{second}", f"d{second}"],
        ids=[1, 1, None, None],
    )
    assert (
        sum(len(row.kept) == 1 for row in remove_repeated_substrings(docs).collect())
        == 2
    )
