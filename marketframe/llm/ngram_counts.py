"""Count the words and n-grams in a corpus and store the results in hash arrays.

Words are counted first and assigned IDs by frequency. Each n-gram order then takes one shuffle, from highest
to lowest. Rows are pre-aggregated map-side, and n-grams are sharded on all their words, so no word or
context becomes a hot key. Rows are shuffled in packed binary blocks, at about two bytes per word.

Kneser-Ney smoothing needs the number of distinct left and right extensions of each shorter n-gram. If all
longer n-grams were unique, both numbers would equal the shorter n-gram's frequency. So only the few
repeated n-grams emit corrections to the next lower order, and the counts remain exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketframe.llm.arrays import (
    group_indices,
    concat_bytes,
    splitmix64,
    run_starts,
    slice_batches,
    stable_argsort,
    split_words,
)
from marketframe.llm.hash_arrays import HashArrays
from marketframe.llm.shuffles import group_by_partition_id, reliable_checkpoint

# Reserved word IDs. A failed lookup returns UNKNOWN.
UNKNOWN, START, END, FIRST_WORD = range(4)

SHARD_ROWS = 2**20

# Fields stored per n-gram: its count, the total count of its right extensions, and the number of those
# extensions with a count of 1, 2, and 3 or more. Below the highest order, counts are continuation
# counts: the number of distinct words that precede the n-gram.
COUNT = 0
FOLLOWER_TOTAL = 1
FOLLOWER_KINDS = slice(2, 5)

# Each row holds an n-gram, an event code and an event count. SEEN is an occurrence of the n-gram, PRECEDED_ALIKE
# a repeat occurrence after the same word, and CONTINUED_ALIKE an occurrence whose right extension is repeated.
# Higher codes record one such extension with a count of ``event - CONTINUED_ALIKE``.
SEEN, PRECEDED_ALIKE, CONTINUED_ALIKE = range(3)

# Most n-grams are singletons, so their blocks store only the word IDs.
_BLOCK_SCHEMA = "shard int, seen_once boolean, packed binary"
_BLOCK_COLUMNS = ["shard", "seen_once", "packed"]


@dataclass(frozen=True)
class NgramCounts:
    """The ``vocabulary``, with each word's ID and count, and the ``ngrams`` tables from lowest to highest order.

    ``n_tokens`` and ``n_types`` are the total and distinct token counts, including END markers.
    """

    vocabulary: HashArrays
    ngrams: Sequence[HashArrays]
    n_texts: int
    n_tokens: int
    n_types: int


def count_ngrams(texts: DataFrame, order: int, folder: str) -> NgramCounts:
    """Count all n-grams up to length ``order`` in the non-null ``text`` column and write the counts to ``folder``."""
    spark = texts.sparkSession
    texts = texts.select("text")
    word_counts = reliable_checkpoint(_word_counts(texts))
    n_texts, (n_words, n_distinct) = (
        texts.count(),
        word_counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first(),
    )

    # Use a power-of-two shard count so that Spark's modulo of a signed hash matches the unsigned modulo.
    n_word_shards = 2 ** (2 * n_distinct // SHARD_ROWS).bit_length()
    # Higher orders have about one row per token. Unigrams have one per distinct word, plus a few bigram corrections.
    row_estimates = dict.fromkeys(range(order, 1, -1), n_words + n_texts) | {
        1: 4 * n_distinct
    }
    shard_counts = {
        length: math.ceil((n_rows + 1) / SHARD_ROWS)
        for length, n_rows in row_estimates.items()
    }

    with HashArrays.building(
        spark, f"{folder}/words", n_word_shards, n_distinct, width=2, stored_bits=64
    ) as vocabulary:
        unigrams = reliable_checkpoint(
            _store_vocabulary(word_counts, vocabulary, n_texts, shard_counts[1])
        )
    tables, corrections = [], unigrams.limit(0)
    for length, n_rows in row_estimates.items():
        occurrences = (
            _extract_ngram_blocks(texts, vocabulary, length, shard_counts[length])
            if length > 1
            else unigrams
        )
        width = 1 if length == order else FOLLOWER_KINDS.stop
        with HashArrays.building(
            spark, f"{folder}/{length}-grams", shard_counts[length], n_rows, width
        ) as table:
            corrections = reliable_checkpoint(
                _store_ngram_order(
                    occurrences.union(corrections),
                    length,
                    table,
                    shard_counts.get(length - 1),
                )
            )
        tables.insert(0, table)
    return NgramCounts(
        vocabulary, tables, n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
    )


def encode_texts(
    texts: pa.Array, vocabulary: HashArrays, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as a flat array of word IDs, with ``padding`` START tokens before each text and one END after it.

    Also return each token's input row index and its count in the vocabulary.
    """
    hashes, indices, row_indices = _hash_words(texts)
    lengths = np.bincount(row_indices, minlength=len(texts)) + padding + 1
    tokens = np.full(lengths.sum(), START)
    counts = np.zeros(lengths.sum(), np.int64)
    positions = np.arange(len(row_indices)) + row_indices * (padding + 1) + padding
    tokens[positions], counts[positions] = (
        vocabulary.lookup(hashes).take(indices, axis=0).T
    )
    tokens[np.cumsum(lengths) - 1] = END
    return tokens, np.repeat(np.arange(len(texts)), lengths), counts


def hash_ngrams(word_columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as one array of word IDs per position."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for word_ids in word_columns:
        hashes = splitmix64(hashes + word_ids.view(np.uint64))
    return hashes


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, indices, row_indices = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)),
        indices,
        row_indices,
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2**22):
            hashes, indices, _ = _hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": hashes.view(np.int64),
                    "count": np.bincount(indices, minlength=len(hashes)),
                }
            )

    return (
        texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _store_vocabulary(
    word_counts: DataFrame, vocabulary: HashArrays, n_texts: int, n_unigram_shards: int
) -> DataFrame:
    """Assign word IDs and write the vocabulary. Return the packed blocks of unigram occurrences."""

    def write_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        shard, rows = key[0].as_py(), rows.drop_null()
        sort_indices = stable_argsort(rows["word"].to_numpy().view(np.uint64))
        hashes = rows["word"].to_numpy().view(np.uint64)[sort_indices]
        counts = rows["count"].to_numpy()[sort_indices]
        word_ids = (
            FIRST_WORD
            + np.argsort(np.argsort(-counts, kind="stable")) * vocabulary.n_shards
            + shard
        )
        vocabulary.write(shard, hashes, np.column_stack([word_ids, counts]))
        if shard == 0:
            word_ids = np.append(word_ids, [START, END])
            counts = np.append(counts, [n_texts, n_texts])
        return _pack_blocks(
            [word_ids], np.full(len(word_ids), SEEN), counts, n_unigram_shards
        )

    sharded_df = word_counts.withColumn(
        "shard", F.pmod("word", F.lit(vocabulary.n_shards))
    )
    return _group_by_shard(sharded_df, vocabulary.n_shards).applyInArrow(
        write_shard, _BLOCK_SCHEMA
    )


def _extract_ngram_blocks(
    texts: DataFrame, vocabulary: HashArrays, length: int, n_shards: int
) -> DataFrame:
    """Return packed blocks of all n-grams of the given length, including each text's initial all-START context."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, row_indices, _ = encode_texts(
                batch["text"], vocabulary, padding=length
            )
            starts = np.flatnonzero(
                row_indices[: 1 - length] == row_indices[length - 1 :]
            )
            word_columns = [tokens[starts + offset] for offset in range(length)]
            yield from _pack_blocks(
                word_columns, np.full(len(starts), SEEN), np.ones_like(starts), n_shards
            ).to_batches()

    return texts.mapInArrow(extract_blocks, _BLOCK_SCHEMA)


def _store_ngram_order(
    blocks: DataFrame, length: int, table: HashArrays, n_lower_order_shards: int | None
) -> DataFrame:
    """Aggregate and write the n-grams of one length. Return the lower-order correction blocks for repeated n-grams."""

    def write_shard(key: tuple[pa.Scalar], shard_blocks: pa.Table) -> pa.Table:
        *word_columns, events, event_counts = _unpack_blocks(shard_blocks, length)
        hashes = hash_ngrams(word_columns)
        sort_indices = stable_argsort(hashes)
        starts = run_starts(hashes[sort_indices])
        events, event_counts, unique_indices = (
            events[sort_indices],
            event_counts[sort_indices],
            sort_indices[starts],
        )

        def sum_by_ngram(weights: np.ndarray) -> np.ndarray:
            return np.add.reduceat(event_counts * weights, starts)

        frequencies = sum_by_ngram(events == SEEN)
        columns = [
            (frequencies - sum_by_ngram(events == PRECEDED_ALIKE))
            * (word_columns[-1][unique_indices] != START)
        ]
        if table.width > 1:
            n_singletons = frequencies - sum_by_ngram(events == CONTINUED_ALIKE)
            follower_counts = np.maximum(events - CONTINUED_ALIKE, 0)
            columns += [
                n_singletons + sum_by_ngram(follower_counts),
                n_singletons + sum_by_ngram(follower_counts == 1),
            ]
            columns += [
                sum_by_ngram(follower_counts == 2),
                sum_by_ngram(follower_counts > 2),
            ]
        table.write(key[0].as_py(), hashes[unique_indices], np.column_stack(columns))
        if n_lower_order_shards is None:
            return shard_blocks.slice(0, 0)

        is_repeated = (frequencies > 1) & (columns[COUNT] > 0)
        word_columns, frequencies, counts = (
            [word_ids[unique_indices[is_repeated]] for word_ids in word_columns],
            frequencies[is_repeated],
            columns[COUNT][is_repeated],
        )
        lower_order_columns = [
            np.concatenate([suffix, context, context])
            for context, suffix in zip(word_columns, word_columns[1:])
        ]
        events = np.append(
            np.repeat([PRECEDED_ALIKE, CONTINUED_ALIKE], len(frequencies)),
            CONTINUED_ALIKE + counts,
        )
        return _pack_blocks(
            lower_order_columns,
            events,
            np.concatenate([frequencies - 1, frequencies, np.ones_like(frequencies)]),
            n_lower_order_shards,
        )

    return _group_by_shard(blocks, table.n_shards).applyInArrow(
        write_shard, _BLOCK_SCHEMA
    )


def _group_by_shard(rows: DataFrame, n_shards: int) -> GroupedData:
    """Group rows by ``shard``, adding a null placeholder row to each so that empty shards still write a file."""
    padded_df = rows.unionByName(
        rows.sparkSession.range(0, n_shards, 1, 1).toDF("shard"),
        allowMissingColumns=True,
    )
    return group_by_partition_id(padded_df, "shard", n_shards)


def _pack_blocks(
    word_columns: Sequence[np.ndarray],
    events: np.ndarray,
    event_counts: np.ndarray,
    n_shards: int,
) -> pa.Table:
    """Sum the counts of duplicate rows and pack them by shard. The cost is independent of the number of shards."""
    hashes = hash_ngrams(word_columns)
    keys = hashes + events.view(np.uint64)
    sort_indices = stable_argsort(keys)
    starts = run_starts(keys[sort_indices])
    unique_indices = sort_indices[starts]
    totals = np.zeros_like(event_counts)
    totals[unique_indices] = np.add.reduceat(event_counts[sort_indices], starts)

    def pack_rows(seen_once: bool, columns: Sequence[np.ndarray]) -> pa.Table:
        row_indices = np.flatnonzero(
            (totals > 0) & (((events == SEEN) & (totals == 1)) == seen_once)
        )
        shard_order, shards, bounds = group_indices(
            hashes[row_indices] % np.uint64(n_shards)
        )
        values = np.column_stack([column[row_indices] for column in columns]).take(
            shard_order, axis=0
        )
        data, offsets = _to_varints(values.ravel())
        buffers = [
            None,
            pa.py_buffer(offsets[bounds * len(columns)].astype(np.int32)),
            pa.py_buffer(data),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(shards), buffers)
        return pa.table(
            [shards.astype(np.int32), np.full(len(shards), seen_once), packed],
            _BLOCK_COLUMNS,
        )

    return pa.concat_tables(
        [
            pack_rows(True, word_columns),
            pack_rows(False, [*word_columns, events, totals]),
        ]
    )


def _unpack_blocks(blocks: pa.Table, length: int) -> list[np.ndarray]:
    """Decode ``blocks`` into one column per word position, followed by the event codes and event counts."""
    singleton_columns, other_columns = (
        _from_varints(concat_bytes(blocks["packed"].filter(mask).combine_chunks())[0])
        .reshape(-1, width)
        .T
        for mask, width in (
            (blocks["seen_once"], length),
            (pc.invert(blocks["seen_once"]), length + 2),
        )
    )
    implicit_columns = np.full(singleton_columns.shape[1], SEEN), np.ones(
        singleton_columns.shape[1], np.int64
    )
    return [
        np.concatenate(parts)
        for parts in zip([*singleton_columns, *implicit_columns], other_columns)
    ]


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints (seven data bits and a continuation bit per byte). Return the bytes and value offsets."""
    byte_lengths = np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << n_bits
    offsets = np.concatenate([[0], np.cumsum(byte_lengths, dtype=np.int64)])
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while values.size:
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data, offsets


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while pending_indices.size:
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending_indices = pending_indices[remaining]
        positions = positions[remaining] - 1
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
    return values
