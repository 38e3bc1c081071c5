"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A *window* is a byte string of the minimum match length. Its *anchor* (minimizer) is the minimum hash of its
short substrings, so equal windows have equal anchors. Consecutive windows with the same anchor form a *snippet*.

1. Count anchors. A snippet whose anchor occurs only once cannot contain a duplicate and is filtered out.
2. Partition the remaining snippets into shards by anchor. Each shard builds a suffix array, in which equal
   windows are adjacent, and marks all but the first occurrence as duplicates.
3. Salt skewed anchors that are too large for one shard across several. Their remaining windows form
   sorted runs, which are merged across shards using binary search.

Hashes are only used to co-locate candidates. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import (
    sliding_uint64,
    concat_bytes,
    splitmix64,
    run_starts,
    slice_batches,
)
from marketframe.llm.documents import DOC_KEY_COLUMNS, with_doc_key, join_annotations
from marketframe.llm.shuffles import (
    group_by_partition_id,
    reliable_checkpoint,
    saved_for_now,
)
from marketframe.llm.suffix_array import (
    build_lcp_array,
    find_duplicate_positions,
    build_suffix_array,
)
from marketframe.operators.partitioning import lookup_join, get_partition_count

ANCHOR_BYTES = 24
MAX_SNIPPET_WINDOWS = 4096
SHARD_BYTES = 2**20

# Each row is either a duplicate span or, if `lane` (the merge partition) is set, a sorted run still to be merged.
_RESULT_SCHEMA = (
    "key_id long, key_hash long, start long, end long, lane long, run binary"
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Texts are treated as UTF-8 bytes, and matches never cross document boundaries. Returns one row per input
    row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (zero-based ``start``, exclusive ``end``) and the
    ``kept`` bytes, which may begin or end mid-character. Null text is treated as empty. Duplicate rows count
    as one document and are not deduplicated against each other. Ties between ids are broken by corpus order.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = with_doc_key(docs.select("doc_id", "text"))
    span_bounds = find_repeated_spans(texts, min_bytes).groupBy(*DOC_KEY_COLUMNS)
    span_bounds = span_bounds.agg(
        *(
            F.sort_array(F.collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        )
    )
    # Merge overlapping spans: with starts and ends sorted independently, a start past the previous end marks a gap.
    merged_spans = span_bounds.selectExpr(
        *DOC_KEY_COLUMNS,
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start",
        "filter(ends, (end, i) -> i = size(ends) - 1 OR get(starts, i + 1) > end) AS end",
    )
    texts_with_spans = join_annotations(texts, merged_spans).selectExpr(
        "doc_id",
        "binary(text) AS bytes",
        "coalesce(start, array()) AS start",
        "coalesce(end, array()) AS end",
    )
    gap_bounds_sql = (
        "array_prepend(end, 0L), array_append(start, bigint(length(bytes)))"
    )
    kept_segments_sql = f"zip_with({gap_bounds_sql}, (first, stop) -> string(substring(bytes, int(first + 1), int(stop - first))))"
    return texts_with_spans.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "arrays_zip(start, end) AS removed",
        f"binary(array_join({kept_segments_sql}, '')) AS kept",
    )


def find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return possibly overlapping spans (``start``, ``end``) covering all repeats in texts keyed by ``with_doc_key``."""
    raw_snippets = texts.select(
        *DOC_KEY_COLUMNS, F.col("text").cast("binary")
    ).mapInArrow(
        lambda batches: (
            _split_into_snippets(batch, min_bytes)
            for batch in slice_batches(batches, 2**18)
        ),
        "key_id long, key_hash long, anchor long, start int, n_bytes int, recurs boolean",
    )
    with saved_for_now(raw_snippets) as snippets:
        anchor_stats = snippets.groupBy("anchor").agg(
            F.expr("sum(1 + int(recurs)) AS uses"), F.expr("sum(n_bytes) AS load")
        )
        repeated_anchors = reliable_checkpoint(
            anchor_stats.filter("uses > 1").selectExpr(
                "anchor", "load", f"ceil(load / {SHARD_BYTES}) AS n_parts"
            )
        )
        candidates_by_doc = reliable_checkpoint(
            _candidate_snippets(snippets, repeated_anchors)
        )
    n_shards = math.ceil(
        (repeated_anchors.agg(F.sum("load")).first()[0] or 1) / SHARD_BYTES
    )

    candidate_docs = join_annotations(
        texts.select(*DOC_KEY_COLUMNS, "row").dropDuplicates(DOC_KEY_COLUMNS),
        candidates_by_doc,
        "inner",
    )
    candidates = candidate_docs.selectExpr(
        *DOC_KEY_COLUMNS, "binary(string(row.text)) AS bytes", "suspects"
    )
    shards = candidates.selectExpr("*", "inline(suspects)").selectExpr(
        *(*DOC_KEY_COLUMNS, "anchor", "n_parts", "start", "recurs"),
        "substring(bytes, start + 1, n_bytes) AS snippet",
        f"pmod(xxhash64(anchor) % {n_shards} + part, {n_shards}) AS shard",
    )
    shards = group_by_partition_id(shards, "shard", n_shards)
    shard_results = reliable_checkpoint(
        shards.applyInArrow(
            lambda shard: _search_shard(shard, min_bytes), _RESULT_SCHEMA
        )
    )
    sorted_runs = (
        shard_results.filter("lane IS NOT NULL")
        .select("lane", "run")
        .repartition(get_partition_count(texts), "lane")
    )
    cross_shard_spans = sorted_runs.groupBy("lane").applyInArrow(
        lambda lane: _merge_partition(lane, min_bytes), _RESULT_SCHEMA
    )
    return (
        shard_results.filter("lane IS NULL")
        .unionByName(cross_shard_spans)
        .select(*DOC_KEY_COLUMNS, "start", "end")
    )


def _candidate_snippets(snippets: DataFrame, repeated_anchors: DataFrame) -> DataFrame:
    """Collect each document's snippets that have a repeated anchor. Skewed anchors are salted, including in this join."""
    skewed_anchors = repeated_anchors.filter("n_parts > 1").select("anchor", "n_parts")
    salted_snippets = lookup_join(snippets, skewed_anchors, ["anchor"], "left").fillna(
        {"n_parts": 1}
    )
    salted_snippets = salted_snippets.withColumn(
        "part", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_parts")
    )
    salted_anchors = repeated_anchors.selectExpr(
        "anchor", "explode(sequence(0, n_parts - 1)) AS part"
    )
    candidates = salted_snippets.join(
        salted_anchors.hint("shuffle_hash"), ["anchor", "part"], "left_semi"
    ).repartition(*DOC_KEY_COLUMNS)
    snippet_list = F.collect_list(
        F.struct("anchor", "part", "n_parts", "start", "n_bytes", "recurs")
    )
    return (
        candidates.distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(snippet_list.alias("suspects"))
    )


def _split_into_snippets(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split texts into snippets. ``recurs`` is true if the anchor substring occurs more than once in the snippet."""
    data, offsets = concat_bytes(batch["text"])
    window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    change_positions, anchors, repeat_positions = map(
        np.concatenate, zip(*_anchor_changes(data, window))
    )
    boundaries = np.unique(np.concatenate([change_positions, offsets, window_stops]))
    oversized = np.flatnonzero(np.diff(boundaries) > MAX_SNIPPET_WINDOWS)
    boundaries = np.unique(
        np.concatenate(
            [
                boundaries,
                *(
                    np.arange(boundaries[i], boundaries[i + 1], MAX_SNIPPET_WINDOWS)
                    for i in oversized
                ),
            ]
        )
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[rows]
    rows, starts, ends = (
        rows[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
            "anchor": anchors[np.searchsorted(change_positions, starts, "right") - 1],
            "start": (starts - offsets[rows]).astype(np.int32),
            "n_bytes": (ends - starts + window - 1).astype(np.int32),
            "recurs": np.searchsorted(repeat_positions, ends)
            > np.searchsorted(repeat_positions, starts, "right"),
        }
    )


def _anchor_changes(
    data: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the window positions where the anchor changes, the new anchors, and where an anchor repeats."""
    yield (np.empty(0, np.int64),) * 3
    anchor_bytes = min(ANCHOR_BYTES, max(window // 16 * 8, 8))
    hashes_per_window = window - anchor_bytes + 1
    chunk_size = 2**14
    for chunk_start in range(0, len(data) - window + 1, chunk_size):
        # Overlap the previous chunk by one window to detect an anchor change at the chunk boundary.
        scan_start = max(chunk_start - 1, 0)
        word_hashes = splitmix64(
            sliding_uint64(data[scan_start : chunk_start + chunk_size + window - 1])[
                :-8
            ]
        )
        hashes = word_hashes[: len(word_hashes) - anchor_bytes + 8]
        for offset in range(8, anchor_bytes, 8):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset : offset + len(hashes)]
            )
        min_hashes = hashes = hashes.view(np.int64)
        width = 1
        while step := min(width, hashes_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        change_positions = run_starts(min_hashes)[chunk_start - scan_start :]
        yield scan_start + change_positions, min_hashes[
            change_positions
        ], scan_start + 1 + np.flatnonzero(
            hashes[hashes_per_window:] == min_hashes[:-1]
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the duplicate spans within a shard and its sorted runs for the cross-shard merge."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")])
    locations = np.column_stack(
        [shard[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start")]
    )
    is_distinct = np.concatenate(
        [[True], (locations[1:] != locations[:-1]).any(axis=1)]
    )
    shard, locations = shard.filter(is_distinct), locations[is_distinct]
    snippets = shard["snippet"].combine_chunks()
    anchors, n_parts, recurs = (
        shard[name].to_numpy() for name in ("anchor", "n_parts", "recurs")
    )

    # Add identical snippets to the suffix array only once, and skip them if their anchor is then unique.
    is_duplicate = np.ones(len(shard), bool)
    is_duplicate[
        np.unique(snippets.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    ] = False
    anchor_ids = np.unique(anchors, return_inverse=True)[1]
    needs_search = ~is_duplicate & (
        (np.bincount(anchor_ids, ~is_duplicate)[anchor_ids] > 1)
        | recurs
        | (n_parts > 1)
    )
    duplicate_spans = _build_span_table(
        locations[is_duplicate], np.diff(concat_bytes(snippets)[1])[is_duplicate]
    )
    if not needs_search.any():
        return duplicate_spans

    data, offsets = concat_bytes(snippets.filter(needs_search))
    snippet_ids = np.repeat(np.flatnonzero(needs_search), np.diff(offsets))
    offset_in_snippet = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))

    def to_corpus_locations(positions: np.ndarray) -> np.ndarray:
        return locations[snippet_ids[positions]] + offset_in_snippet[
            positions, None
        ] * [0, 0, 1]

    windows, is_first = _sorted_windows(data, snippet_ids, window)
    tables = [
        duplicate_spans,
        _window_spans(to_corpus_locations(np.sort(windows[~is_first])), window),
    ]
    pending_windows = windows[is_first & (n_parts[snippet_ids[windows]] > 1)]
    partition_ids = _assign_merge_partitions(
        data,
        pending_windows,
        window,
        anchors[snippet_ids[pending_windows]],
        n_parts[snippet_ids[pending_windows]],
    )
    partition_order = np.argsort(partition_ids, kind="stable")
    substrings = np.lib.stride_tricks.sliding_window_view(data, window)
    partition_starts = run_starts(partition_ids[partition_order])
    runs = [
        zstandard.compress(
            to_corpus_locations(positions).tobytes() + substrings[positions].tobytes()
        )
        for positions in np.split(pending_windows[partition_order], partition_starts)[
            1:
        ]
    ]
    tables.append(
        _build_result_table(
            lane=pa.array(partition_ids[partition_order][partition_starts]),
            run=pa.array(runs, pa.binary()),
        )
    )
    return pa.concat_tables(tables)


def _sorted_windows(
    data: np.ndarray, snippet_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of windows contained in a single snippet, in suffix order, and a first-occurrence mask."""
    suffix_array, rank = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, rank, window) < window)
    within_snippet = (
        snippet_ids == np.append(snippet_ids[window - 1 :], np.full(window - 1, -1))
    )[suffix_array]
    windows = suffix_array[within_snippet]
    group_starts = run_starts(group_ids[within_snippet])
    return windows, windows == np.repeat(
        np.minimum.reduceat(windows, group_starts),
        np.diff(group_starts, append=len(windows)),
    )


def _assign_merge_partitions(
    data: np.ndarray,
    starts: np.ndarray,
    window: int,
    anchors: np.ndarray,
    n_parts: np.ndarray,
) -> np.ndarray:
    """Hash-partition a skewed anchor's windows on their full contents, so no merge exceeds one shard's worth of data."""
    words = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, window - 8, 8), window - 8):
        hashes = splitmix64(hashes + words[starts + offset])
    return anchors + hashes.view(np.int64) % (2 * n_parts)


def _merge_partition(lane: pa.Table, window: int) -> pa.Table:
    locations, substrings = [], []
    for run in lane["run"]:
        payload = zstandard.decompress(run.as_py())
        n_windows = len(payload) // (24 + window)
        locations.append(
            np.frombuffer(payload, np.int64, 3 * n_windows).reshape(n_windows, 3)
        )
        substrings.append(np.frombuffer(payload, f"S{window}", offset=24 * n_windows))
    run_ends = np.cumsum([len(run) for run in locations])
    locations = np.concatenate(locations)
    corpus_order = np.lexsort(locations.T[::-1])
    duplicate_positions = find_duplicate_positions(
        list(zip(substrings, np.split(np.argsort(corpus_order), run_ends[:-1])))
    )
    return _window_spans(locations[corpus_order[np.sort(duplicate_positions)]], window)


def _window_spans(locations: np.ndarray, window: int) -> pa.Table:
    """Merge each run of consecutive windows into one span. ``locations`` must be in corpus order."""
    span_starts = np.flatnonzero(
        np.concatenate(
            [
                [len(locations) > 0],
                (np.diff(locations, axis=0) != [0, 0, 1]).any(axis=1),
            ]
        )
    )
    return _build_span_table(
        locations[span_starts], np.diff(span_starts, append=len(locations)) + window - 1
    )


def _build_span_table(locations: np.ndarray, n_bytes: np.ndarray) -> pa.Table:
    key_id, key_hash, start = map(pa.array, locations.T)
    return _build_result_table(
        key_id=key_id,
        key_hash=key_hash,
        start=start,
        end=pa.array(locations[:, 2] + n_bytes),
    )


def _build_result_table(**columns: pa.Array) -> pa.Table:
    column_types = dict.fromkeys(
        (*DOC_KEY_COLUMNS, "start", "end", "lane"), pa.int64()
    ) | {"run": pa.binary()}
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            name: columns.get(name, pa.nulls(n_rows, dtype))
            for name, dtype in column_types.items()
        }
    )
