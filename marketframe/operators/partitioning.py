"""Skew-resistant joins and aggregations for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketframe.session import is_local
from marketframe.sources.scratch import checkpoint, materialize

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A key is hot if its row count exceeds both this fraction of the average rows per task and NEGLIGIBLE_ROWS.
HOT_PART_OF_TASK = 0.5
NEGLIGIBLE_ROWS = 5000

LOAD_BUCKETS = 1024
MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100

# More splits of a key per task than this would replicate more rows without reducing skew.
MAX_SPLITS_PER_TASK = 8

# Spark sizes tasks by compressed bytes, but sorts and aggregations need far more memory, so size by row count instead.
ROWS_PER_TASK = 250_000


class KeyStats(NamedTuple):
    """A DataFrame's total row count (``rows``) and whether it has a hot key (``hot``)."""

    rows: int
    hot: bool


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count to use when Spark cannot size partitions by bytes.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


def is_hot(df: DataFrame, key_rows: float, total_rows: int) -> bool:
    """Return whether a key with ``key_rows`` out of ``total_rows`` rows would overload a single task."""
    return key_rows > max(
        HOT_PART_OF_TASK * total_rows / get_partition_count(df), NEGLIGIBLE_ROWS
    )


def has_hot_key(df: DataFrame, *key: Column | str) -> bool:
    """Return whether shuffling by ``key`` would overload a task."""
    return compute_key_stats(df, *key).hot


def compute_key_stats(df: DataFrame, *key: Column | str) -> KeyStats:
    """Count the rows and detect whether a shuffle by ``key`` would be skewed.

    Rows are counted per hash bucket rather than per key, so the check reads only the key columns and
    shuffles a fixed number of counters per task. A hot key raises its bucket's count above the median.
    """
    buckets = df.groupBy(F.pmod(F.xxhash64(*key), F.lit(LOAD_BUCKETS))).count()
    counts = [row["count"] for row in buckets.collect()]
    counts += [0] * (LOAD_BUCKETS - len(counts))
    return KeyStats(
        sum(counts), is_hot(df, max(counts) - statistics.median(counts), sum(counts))
    )


def repartition_by_row_count(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """Repartition a DataFrame of at most ``rows`` rows by ``key``, targeting ``ROWS_PER_TASK`` rows per task.

    The DataFrame is returned unchanged if one task per core already meets that target.
    """
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    if num_partitions <= min(
        get_partition_count(df), df.sparkSession.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(num_partitions, *key)


def aggregate_per_step(
    df: DataFrame, series: str, step: str, *aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` per ``series`` and ``step``, for downstream processing per series.

    A single shuffle by series into bounded partitions serves both operations. If a series is hot,
    the aggregation runs first to reduce the row count, at the cost of a second shuffle.
    """
    key_stats = compute_key_stats(df, series)
    if not key_stats.hot:
        df = repartition_by_row_count(df.repartition(series), key_stats.rows, series)
    aggregated = df.groupBy(series, step).agg(*map(F.expr, aggregates))
    return (
        repartition_by_row_count(aggregated, key_stats.rows, series)
        if key_stats.hot
        else aggregated
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per ``key``. Each task shuffles at most one row per key."""
    order = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_columns = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(
        *(F.expr(f"max_by({name}, {order}) AS {name}") for name in value_columns)
    )


def get_latest_per_step(
    df: DataFrame,
    series: Sequence[str],
    step: str,
    order_by: Sequence[str],
    key_stats: KeyStats,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per ``series`` and ``step``.

    The result is normally partitioned by series and sorted by step, so downstream windows over the series
    need neither a shuffle nor a sort. If ``key_stats`` reports a hot series, an aggregation removes
    duplicates before they are shuffled to a single task.
    """
    if key_stats.hot:
        return get_latest_per_key(df, [*series, step], order_by)
    df = repartition_by_row_count(df, key_stats.rows, *series)
    next_step = f"lead({step}) OVER (PARTITION BY {', '.join(series)} ORDER BY {', '.join([step, *order_by])})"
    flagged = df.selectExpr("*", f"{next_step} IS DISTINCT FROM {step} AS _latest")
    return flagged.filter("_latest").drop("_latest")


def partition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``_slice``.

    Range bounds are sampled, so the result is materialized to keep it consistent across reads and retries.
    """
    partitioned = df.repartitionByRange(get_partition_count(df), *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    return materialize(partitioned)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough; otherwise the join shuffles."""
    df, is_small = _materialize_and_check_size(df)
    return F.broadcast(df) if is_small else df


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key``, where ``fact_df`` has any number of rows per key and ``lookup_df`` at most one.

    ``lookup_df`` is broadcast if its measured size is small enough. Otherwise the hottest keys of ``fact_df``,
    up to a fixed number per task, are salted to avoid skew regardless of the session's settings.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return fact_df.join(F.broadcast(lookup_df), list(key), how)
    hot_keys = _get_key_split_counts(fact_df, key, NEGLIGIBLE_ROWS, "_salts").orderBy(
        F.desc("_salts"), *key
    )
    top_hot_keys = F.broadcast(
        checkpoint(hot_keys.limit(MAX_SPLITS_PER_TASK * get_partition_count(fact_df)))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(top_hot_keys, list(key), "left").select(
            *df.columns, salt.alias("_salt")
        )

    num_salts = F.expr("coalesce(_salts, 1)")
    salted_facts = add_salt(fact_df, F.pmod(F.xxhash64(*fact_df.columns), num_salts))
    return salted_facts.join(
        add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*key, "_salt"],
        how,
    ).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on a ``key`` that may be skewed on either or both sides. Each side's rows must be distinct.

    A hot key's left rows are hashed into the bands of a grid and its right rows into the columns, and each
    tile is joined independently. All other keys have a single tile and are not replicated.
    """
    left_splits = _get_key_split_counts(left, key, NEGLIGIBLE_ROWS, "_bands")
    right_splits = _get_key_split_counts(right, key, NEGLIGIBLE_ROWS, "_columns")
    split_counts = broadcast_if_small(left_splits.join(right_splits, list(key), "full"))

    def assign_tiles(
        df: DataFrame, hashed_column: str, exploded_column: str
    ) -> DataFrame:
        return df.join(split_counts, list(key), "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hashed_column}s, 1)) AS {hashed_column}",
            f"explode(sequence(0, coalesce({exploded_column}s, 1) - 1)) AS {exploded_column}",
        )

    tile_key = ["_band", "_column"]
    return (
        assign_tiles(left, "_band", "_column")
        .join(assign_tiles(right, "_column", "_band"), [*key, *tile_key])
        .drop(*tile_key)
    )


def broadcast_or_tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Broadcast ``right`` to avoid a shuffle if it is small enough; otherwise fall back to ``tiled_join``."""
    right, is_small = _materialize_and_check_size(right)
    return (
        left.join(F.broadcast(right), list(key))
        if is_small
        else tiled_join(left, right, key)
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join on ``key``, where ``fact_df`` has any number of small rows per key and ``lookup_df`` a bounded number.

    Spark's built-in skew handling is based on input bytes, so it misses keys whose small rows each
    join to a long history. Each key gets one salt per ``ROWS_PER_SALT`` rows of ``fact_df``, assigned by
    hashing ``salt_by``. Only keys with multiple salts are replicated in ``lookup_df``.
    """
    hot_keys = _get_key_split_counts(fact_df, [key], ROWS_PER_SALT, "_salts")

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        salted = df.join(hot_keys, key, "left").selectExpr(
            *df.columns, f"{salt} AS _salt"
        )
        return salted.repartition(get_partition_count(df), key, "_salt")

    salted_facts = add_salt(fact_df, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    # Spark underestimates the size of arrays and exploded rows and might broadcast them. A sort-merge join can spill.
    return (
        salted_facts.hint("merge").join(replicated_lookup, [key, "_salt"]).drop("_salt")
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    observation = Observation()
    df = checkpoint(
        df.observe(
            observation, F.expr("sum(octet_length(to_json(struct(*)))) AS bytes")
        )
    )
    return df, (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES


def _get_key_split_counts(
    df: DataFrame, key: Sequence[str], rows_per_split: int, name: str
) -> DataFrame:
    """Return the keys that need splitting, with their split count in the column ``name``."""
    split_count = f"least(ceil(count(*) / {rows_per_split}), {MAX_SPLITS_PER_TASK * get_partition_count(df)})"
    return df.groupBy(*key).agg(F.expr(split_count).alias(name)).filter(F.col(name) > 1)
