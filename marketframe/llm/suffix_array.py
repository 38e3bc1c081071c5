"""Per-shard suffix and longest common prefix (LCP) arrays, and merging of sorted runs across shards."""

from __future__ import annotations

from collections import deque

import numpy as np

from marketframe.llm.arrays import sliding_uint64, run_starts, stable_argsort

INITIAL_PREFIX_BYTES = 5

# Kasai's algorithm is sequential, so it is vectorised over lanes of this many bytes that are scanned in lockstep.
LANE_BYTES = 64


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the byte array ``data`` and the rank of each suffix.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with the
    same prefix so far form a group, identified by its last slot. Only groups of two or more are re-sorted,
    using the group of the suffix ``prefix_length`` bytes ahead as the sort key.
    """
    size = len(data)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    # Group ids start at 1 so that the empty suffix sorts first.
    group_ids = np.zeros(size + 1, np.uint64)
    prefixes = sliding_uint64(data)[:size].byteswap() >> 8 * (8 - INITIAL_PREFIX_BYTES)
    sort_keys = prefixes << 3 | np.minimum(
        size - suffix_array, INITIAL_PREFIX_BYTES
    ).view(np.uint64)
    suffixes = suffix_array
    prefix_length = INITIAL_PREFIX_BYTES
    while slots.size:
        sort_order = stable_argsort(sort_keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        group_starts = run_starts(sort_keys[sort_order])
        group_sizes = np.diff(group_starts, append=len(slots))
        new_group_ids = np.repeat(
            slots[group_starts + group_sizes - 1] + 1, group_sizes
        ).view(np.uint64)
        group_ids[suffixes] = new_group_ids
        is_unsorted = np.repeat(group_sizes > 1, group_sizes)
        slots = slots[is_unsorted]
        suffixes = suffixes[is_unsorted]
        sort_keys = (
            new_group_ids[is_unsorted] << size.bit_length()
            | group_ids[suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array, group_ids[:size].view(np.int64) - 1


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each suffix array entry and its predecessor, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP decreases by at most one per step, so each
    comparison resumes where the previous one ended. Compares eight bytes at a time.
    """
    size = len(data)
    words = sliding_uint64(data)
    predecessors = np.where(rank > 0, suffix_array[rank - 1], size)
    lcp = np.zeros(size, np.int32)
    lengths = np.zeros(-(-size // LANE_BYTES), np.int64)
    for step in range(min(LANE_BYTES, size)):
        positions = np.arange(step, size, LANE_BYTES)
        prev_positions = predecessors[positions]
        max_lengths = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lengths = np.clip(lengths[: len(positions)] - 1, 0, max_lengths)
        active = np.flatnonzero(lengths < max_lengths)
        while active.size:
            n_matched = lengths[active]
            diff_bits = (
                words[positions[active] + n_matched]
                ^ words[prev_positions[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lengths[active] = np.minimum(n_matched, max_lengths[active])
            active = active[(diff_bits == 0) & (n_matched < max_lengths[active])]
        lcp[rank[positions]] = lengths
    return lcp


def find_duplicate_positions(runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Merge runs of sorted, distinct strings and their positions; return all but each string's earliest position.

    Runs are merged pairwise, using binary search to look up the strings of one run in the other.
    """
    queue = deque(runs)
    duplicates = [np.empty(0, np.int64)]
    while len(queue) > 1:
        (left_strings, left_positions), (right_strings, right_positions) = (
            queue.popleft(),
            queue.popleft(),
        )
        indices = np.searchsorted(left_strings, right_strings)
        is_match = (
            left_strings[np.minimum(indices, len(left_strings) - 1)] == right_strings
        )
        duplicates.append(
            np.maximum(left_positions[indices[is_match]], right_positions[is_match])
        )
        left_positions[indices[is_match]] = np.minimum(
            left_positions[indices[is_match]], right_positions[is_match]
        )
        is_new = ~is_match
        queue.append(
            (
                np.insert(left_strings, indices[is_new], right_strings[is_new]),
                np.insert(left_positions, indices[is_new], right_positions[is_new]),
            )
        )
    return np.concatenate(duplicates)
