"""Tests for line chunk deduplication against a brute-force implementation."""

import random
import struct
from itertools import pairwise

import xxhash

from marketframe.llm.line_dedup import drop_repeated_lines, remove_repeated_chunks
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    make_edge_case_rows,
    generate_text,
)


def rolling_hash(lines):
    digest = 42
    for line in lines:
        digest = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(line.encode(), 42)), digest
        )
    return digest - 2**64 * (digest >= 2**63)


def chunks(text):
    lines = text.split("\n")
    nonblank = [line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")]
    hashes = [
        rolling_hash(lines[line_no] for line_no in nonblank[max(i - 1, 0) : i + 1])
        for i in range(len(nonblank))
    ]
    starts = [
        nonblank[i + 1]
        for i in range(1, len(nonblank) - 2)
        if hashes[i - 1] > hashes[i] <= hashes[i + 1]
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *starts, len(lines)])
    ]


def brute_force_dedup(texts):
    seen = set()
    for text in texts:
        retained_lines = []
        for chunk in chunks(text):
            if (
                chunk not in seen
                or sum(bool(line.strip(" \t\r")) for line in chunk) < 2
            ):
                retained_lines += chunk
            seen.add(chunk)
        yield "\n".join(retained_lines)


def block(seed, n_lines):
    return "\n".join(
        generate_text(1000 * seed + line_no, 6) for line_no in range(n_lines)
    )


def test_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    blocks = [block(seed, size) for seed, size in enumerate([1, 2, 5, 12, 20])] + [
        "",
        " \n",
        block(3, 12).upper(),
    ]
    texts = [
        "\n".join(rng.choice([*blocks, block(9 + doc_id, 2)]) for _ in range(5))
        for doc_id in range(60)
    ]
    rows = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert (
        [rows[doc_id].text for doc_id in range(60)]
        == list(brute_force_dedup(texts))
        != texts
    )


def test_detects_duplicate_block_at_any_offset(spark):
    texts = [f"{block(offset + 1, offset + 1)}\n{block(0, 90)}" for offset in range(8)]
    rows = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert rows[0].text == texts[0]
    for offset in range(1, 8):
        assert rows[offset].n_removed_lines > 60 and rows[offset].text.startswith(
            block(offset + 1, offset + 1)
        )


def test_drops_duplicate_multiline_documents(spark):
    originals = [block(size, size) for size in range(1, 12)]
    deduped_df = drop_repeated_lines(
        documents(spark, ["", None, *originals, *originals])
    )
    assert [row.text for row in sorted(deduped_df.collect())] == [
        "",
        None,
        *originals,
        originals[0],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_edge_case_results(remove_repeated_chunks(docs))
    assert [rows[doc_id].text for doc_id in range(1, 6)] == [
        row[1] for row in make_edge_case_rows()[:5]
    ]
    assert [rows[doc_id].n_lines for doc_id in (1, 2, 3)] == [0, 0, 3]
    assert (rows[1].removed, rows[1].lines) == ([], "clash")
    assert sorted(drop_repeated_lines(docs).collect(), key=str) == sorted(
        docs.collect(), key=str
    )
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
