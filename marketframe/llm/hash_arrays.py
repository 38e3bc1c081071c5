"""Sorted arrays that map hashes to rows of counts, written by tasks and memory-mapped by workers.

Hashes are sharded by ``hash % n_shards``. Within a shard, an index encodes the leading bits of each hash,
so only the next bits are stored. Count rows have low cardinality and are dictionary-encoded: each hash
stores only a row id (Pauls and Klein, "Faster and Smaller N-Gram Language Models", 2011).

A shard is small enough for one task to sort. Shards are concatenated into volumes of about a gigabyte, so
that a worker maps few files and can batch its lookups in each.
"""

from __future__ import annotations

import io
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from marketframe.llm.arrays import group_indices
from marketframe.llm.shuffles import reliable_checkpoint
from marketframe.sources.filesystem import make_folder, make_arrow_folder
from marketframe.sources.scratch import passing_folder

MOUNTED_SCHEME = "file:"
SHARDS_PER_VOLUME = 256

# Lookup batch size, small enough that the accessed pages stay in the CPU cache between binary search steps.
SEARCH_ROWS = 4096

_ARRAY_NAMES = ("index", "tails", "row_numbers", "row_starts", "rows")


@dataclass
class HashArrays:
    """A map from hashes to rows of ``width`` counts. With 32 stored bits, the false positive rate is about 1e-9."""

    folder: str
    shard_folder: str
    is_mounted: bool
    n_shards: int
    index_bits: int
    width: int
    stored_bits: int
    _mapped: dict[int, list[np.ndarray]] = field(default_factory=dict, repr=False)

    @classmethod
    @contextmanager
    def building(
        cls,
        spark: SparkSession,
        prefix: str,
        n_shards: int,
        n_hashes: int,
        width: int,
        stored_bits: int = 32,
    ) -> Iterator[HashArrays]:
        """Build arrays for about ``n_hashes`` in a new folder starting with ``prefix``. Tasks must ``write`` every shard.

        Once the ``with`` block exits, workers can look up hashes. They read the folder directly if it is on a
        mounted file system; otherwise each executor downloads a copy.
        """
        folder = f"{prefix}-{uuid.uuid4().hex}"
        with passing_folder(spark) as shard_folder:
            folders = make_arrow_folder(spark, folder), make_arrow_folder(
                spark, shard_folder
            )
            index_bits = max((n_hashes // n_shards).bit_length() - 3, 1)
            table = cls(
                *folders,
                folders[0].startswith(MOUNTED_SCHEME),
                n_shards,
                index_bits,
                width,
                stored_bits,
            )
            yield table
            reliable_checkpoint(
                spark.range(0, table.n_volumes, 1, table.n_volumes).mapInArrow(
                    table._bind_volumes, "id long"
                )
            )
        if not table.is_mounted:
            spark.sparkContext.addFile(make_folder(spark, folder), recursive=True)

    def __getstate__(self) -> dict:
        return vars(self) | {"_mapped": {}}

    @property
    def n_volumes(self) -> int:
        return math.ceil(self.n_shards / SHARDS_PER_VOLUME)

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's sorted, distinct ``hashes``. The write is atomic, so the task is safe to retry."""
        slots, tails = self._split(hashes)
        row_ids = np.zeros(len(hashes), np.int64)
        for column in counts.T:
            composite_keys = (
                row_ids * len(hashes)
                + pa.array(column).dictionary_encode().indices.to_numpy()
            )
            row_ids = (
                pa.array(composite_keys)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        rows = np.zeros((row_ids.max(initial=-1) + 1, self.width), np.int64)
        rows[row_ids] = counts
        slot_sizes = np.bincount(slots, minlength=2**self.index_bits)
        with _atomic_write(self.shard_folder, f"{shard}.npz") as sink:
            buffer = io.BytesIO()
            np.savez(
                buffer,
                sizes=_downcast(slot_sizes),
                tails=tails,
                row_numbers=_downcast(row_ids),
                rows=_downcast(rows),
            )
            sink.write(buffer.getbuffer())

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count row for each hash, or zeros if the hash is not found."""
        shards = (hashes % np.uint64(self.n_shards)).view(np.int64)
        order, volumes, bounds = group_indices(shards // SHARDS_PER_VOLUME)
        results = [
            self._search(
                volume,
                shards.take(batch_indices) - volume * SHARDS_PER_VOLUME,
                hashes.take(batch_indices),
            )
            for volume, start, end in zip(volumes.tolist(), bounds, bounds[1:])
            for batch_indices in np.array_split(
                order[start:end], math.ceil((end - start) / SEARCH_ROWS)
            )
        ]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.concatenate(
            [np.empty((0, self.width), np.int64), *results], dtype=np.int64
        ).take(inverse_order, axis=0)

    def census(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct count rows and the number of hashes that map to each."""
        volume, local_shard = divmod(shard, SHARDS_PER_VOLUME)
        index, _, row_ids, row_starts, rows = self._arrays(volume)
        shard_row_ids = row_ids[
            index[local_shard << self.index_bits] : index[
                local_shard + 1 << self.index_bits
            ]
        ]
        return rows[row_starts[local_shard] : row_starts[local_shard + 1]].astype(
            np.int64
        ), np.bincount(shard_row_ids)

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tails = hashes << self.index_bits >> 64 - self.stored_bits
        return (hashes >> 64 - self.index_bits).view(np.int64), tails.astype(
            f"uint{self.stored_bits}"
        )

    def _search(
        self, volume: int, shards: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized binary search, limiting each hash to the few entries in its index slot."""
        index, tails, row_ids, row_starts, rows = self._arrays(volume)
        if not len(tails):
            return np.zeros((len(hashes), self.width), rows.dtype)
        slots, query_tails = self._split(hashes)
        slots += shards << self.index_bits
        first = index.take(slots).astype(np.int64)
        last = index[1:].take(slots).astype(np.int64) - 1
        positions = first.copy()
        for bit in reversed(range(int((last - first).max()).bit_length())):
            positions += (
                tails.take(np.minimum(positions + (1 << bit), last)) <= query_tails
            ) * (1 << bit)
        positions = np.minimum(positions, last)
        counts = rows.take(
            row_starts.take(shards) + row_ids.take(positions), axis=0, mode="clip"
        )
        counts[
            np.flatnonzero((first > last) | (tails.take(positions) != query_tails))
        ] = 0
        return counts

    def _arrays(self, volume: int) -> list[np.ndarray]:
        if volume not in self._mapped:
            name = self.folder.rpartition("/")[2]
            folder = (
                FileSystem.from_uri(self.folder)[1]
                if self.is_mounted
                else SparkFiles.get(name)
            )
            self._mapped[volume] = [
                np.asarray(np.load(f"{folder}/{volume}-{array}.npy", "r"))
                for array in _ARRAY_NAMES
            ]
        return self._mapped[volume]

    def _bind_volumes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume in batch["id"].to_pylist():
                self._bind(volume)
            yield batch

    def _bind(self, volume: int) -> None:
        """Concatenate a volume's shards into its arrays, holding one shard in memory at a time."""
        fs, folder = FileSystem.from_uri(self.shard_folder)

        def read_shard_arrays(name: str) -> Iterator[np.ndarray]:
            for shard in range(self.n_shards)[volume * SHARDS_PER_VOLUME :][
                :SHARDS_PER_VOLUME
            ]:
                with fs.open_input_file(f"{folder}/{shard}.npz") as source:
                    yield np.load(source)[name]

        def write_array(
            name: str,
            dtype: np.dtype,
            shape: tuple[int, ...],
            chunks: Iterable[np.ndarray],
        ) -> None:
            with _atomic_write(self.folder, f"{volume}-{name}.npy") as sink:
                np.lib.format.write_array_header_1_0(
                    sink, {"descr": dtype.str, "fortran_order": False, "shape": shape}
                )
                for chunk in chunks:
                    sink.write(chunk.astype(dtype).tobytes())

        offsets = {}
        for name in ("tails", "row_numbers", "rows"):
            dtypes, shapes = zip(
                *((array.dtype, array.shape) for array in read_shard_arrays(name))
            )
            offsets[name] = np.cumsum([0, *(shape[0] for shape in shapes)])
            write_array(
                name,
                np.result_type(*set(dtypes)),
                (int(offsets[name][-1]), *shapes[0][1:]),
                read_shard_arrays(name),
            )
        write_array(
            "row_starts", np.dtype(np.int64), offsets["rows"].shape, [offsets["rows"]]
        )
        slot_ends = (
            start + np.cumsum(sizes, dtype=np.int64)
            for start, sizes in zip(offsets["tails"], read_shard_arrays("sizes"))
        )
        index_dtype = np.min_scalar_type(offsets["tails"][-1])
        write_array(
            "index",
            index_dtype,
            (1 + (len(shapes) << self.index_bits),),
            itertools.chain([np.zeros(1)], slot_ends),
        )


@contextmanager
def _atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as sink:
        yield sink
    fs.move(temp_path, f"{folder}/{name}")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
