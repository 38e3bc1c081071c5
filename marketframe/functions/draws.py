"""Deterministic, hash-based random draws.

Each draw is a hash of the seed and the keys that identify it. Unlike ``rand`` and ``sample``, it does
not depend on partitioning, row order or task retries, and any SQL engine can reproduce it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from hashlib import md5
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# The Poisson(1) CDF for k = 0 to 11, scaled to the unsigned 32-bit range.
POISSON_THRESHOLDS = tuple(
    math.floor(2**32 * cdf)
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
)


def seeded_digest(seed: int, *keys: Column | str) -> Column:
    """Return the MD5 hex digest of ``seed|key|key...``. Sorting by it gives a pseudorandom row order."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *keys))


def poisson_weight(
    seed: int, replicate: Column | str, date_col: Column | str
) -> Column:
    """Return the Poisson(1) bootstrap weight: how often a date is sampled, with replacement, in one replicate."""

    def digest_to_weight(digest: Column) -> Column:
        # Fixed-width hex strings sort in numeric order, so the digest needs no conversion.
        hex_thresholds = [f"{threshold:08x}" for threshold in POISSON_THRESHOLDS]
        weight = F.when(digest < hex_thresholds[0], 0)
        for count, hex_threshold in enumerate(hex_thresholds[1:], start=1):
            weight = weight.when(digest < hex_threshold, count)
        return weight.otherwise(len(hex_thresholds))

    # The single-element array binds the digest to a lambda variable, so it is not recomputed for each threshold.
    return F.transform(
        F.array(seeded_digest(seed, replicate, date_col)), digest_to_weight
    )[0]


def random_uint32(seed: int, *keys: Column | str) -> Column:
    """Return the first 32 bits of ``seeded_digest`` as an integer."""
    return F.conv(F.substring(seeded_digest(seed, *keys), 1, 8), 16, 10).cast("long")


def random_uint32_array(seed: int, trial: int, steps: Iterable[str]) -> np.ndarray:
    """Compute ``random_uint32`` in Python for each step of a trial, for tasks that determine ``steps`` at runtime."""
    prefix = f"{seed}|{trial}|"
    digests = b"".join(
        [
            md5((prefix + step).encode(), usedforsecurity=False).digest()
            for step in steps
        ]
    )
    return np.frombuffer(digests, dtype=">u4")[::4].astype(np.int64)


def pack_draws(seed: int, trial: Column | str, steps: Iterable[object]) -> Column:
    """Pack each step's ``seeded_digest`` into one binary value, for a task that runs the entire trial."""
    step_keys = F.from_json(
        F.lit(json.dumps([str(step) for step in steps])), "array<string>"
    )
    return F.unhex(
        F.array_join(
            F.transform(step_keys, lambda step: seeded_digest(seed, trial, step)), ""
        )
    )


def unpack_draw_matrix(packed: pa.Array) -> np.ndarray:
    """Decode a batch of ``pack_draws`` values into a trial-by-step matrix of ``random_uint32`` values."""
    digests = np.frombuffer(b"".join(packed.to_pylist()), dtype=">u4")
    return digests[::4].astype(np.int64).reshape(len(packed), -1)


def poisson_weight_matrix(packed: pa.Array) -> np.ndarray:
    """Decode a batch of ``pack_draws`` values into a replicate-by-date matrix of ``poisson_weight`` values."""
    return np.searchsorted(POISSON_THRESHOLDS, unpack_draw_matrix(packed), side="right")
