"""Small Arrow and numpy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times as large as their text, so tasks take about this much text at a time.
SLICE_BYTES = 2 * 2**20


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges with about ``max_bytes`` of text each. A longer text is never cut."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by ``text_slices`` on their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings one after another, and the offsets where each starts and the last ends."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space. Returns the distinct words, and for every word its index there and its row."""
    lists = pc.ascii_split_whitespace(texts)
    real = pc.not_equal(lists.flatten(), "")
    words = lists.flatten().filter(real).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(lists).filter(real).to_numpy(),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every place up to the end, the eight bytes from there as a little-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of unsigned 64-bit keys, about three times as fast as numpy's own.

    numpy sorts values with vector instructions but indices without, so the index rides in the low
    bits. If that displaces bits of the keys, a second pass over the nearly sorted result settles them.
    """
    index_bits = len(keys).bit_length()
    lost_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    tagged = np.sort(
        keys >> lost_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (tagged & np.uint64(2**index_bits - 1)).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if lost_bits else order


def group_indices(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts non-negative ``numbers``, the distinct ones, and where each begins and the last ends."""
    is_small = numbers.max(initial=0) < 2**16
    order = (
        np.argsort(numbers.astype(np.uint16), kind="stable")
        if is_small
        else stable_argsort(numbers.view(np.uint64))
    )
    starts = run_starts(numbers[order])
    return order, numbers[order[starts]], np.append(starts, len(order))
