"""Pairwise return correlations between symbols in the same industry.

To avoid a self-join on bars, each industry is split into blocks of symbols. One task correlates a
pair of blocks (a *tile*) using a few matrix products. A small industry fits in a single tile, while
a large one is split into many similarly sized tiles that run in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketframe.functions.matrices import centre_rows, build_return_matrix
from marketframe.operators.bars import MIN_RETURN_OBSERVATIONS, collect_return_histories
from marketframe.operators.components import connected_components
from marketframe.operators.partitioning import get_partition_count
from marketframe.sources.scratch import checkpoint

SYMBOLS_PER_BLOCK = 500


def industry_correlations(
    bars: DataFrame, listings: DataFrame, block_size: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of symbols in an industry, over their common dates.

    The output grows quadratically with industry size. Use ``comovement_groups`` for a summary
    with one row per symbol.
    """

    def compute_pair_correlations(tile: pa.Table) -> pa.Table:
        first_idx, second_idx, common_dates, correlation = _correlate(tile)
        symbols = tile["symbol"]
        columns = [
            symbols.take(first_idx),
            symbols.take(second_idx),
            tile["industry"].take(first_idx),
            common_dates,
            correlation,
        ]
        return pa.table(
            columns,
            names=["first", "second", "industry", "common_dates", "correlation"],
        )

    schema = "first STRING, second STRING, industry STRING, common_dates BIGINT, correlation DOUBLE"
    pairs = _group_by_tile(
        _get_listed_return_histories(bars, listings, block_size)
    ).applyInArrow(compute_pair_correlations, schema)
    return pairs.selectExpr(
        "least(first, second) AS symbol_a",
        "greatest(first, second) AS symbol_b",
        "industry",
        "common_dates",
        "correlation",
    )


def comovement_groups(
    bars: DataFrame,
    listings: DataFrame,
    min_correlation: float = 0.6,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group listed symbols into connected components of highly correlated pairs within each industry.

    Instead of an edge list, each tile emits every symbol's degree and the minimum symbol in its local
    component. Only industries that span multiple tiles need their local components merged afterwards.
    """

    def compute_local_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        first_idx, second_idx, _, correlation = _correlate(tile)
        first_idx = first_idx[correlation >= min_correlation]
        second_idx = second_idx[correlation >= min_correlation]
        roots = tile["symbol"].take(_label_components(len(tile), first_idx, second_idx))
        degrees = np.bincount(
            np.concatenate([first_idx, second_idx]), minlength=len(tile)
        )
        return pa.table(
            [tile["symbol"], tile["blocks"], roots, degrees],
            names=["symbol", "blocks", "lowest", "links"],
        )

    histories = checkpoint(_get_listed_return_histories(bars, listings, block_size))
    local_components = checkpoint(
        _group_by_tile(histories).applyInArrow(
            compute_local_components,
            "symbol STRING, blocks BIGINT, lowest STRING, links BIGINT",
        )
    )
    merged_components = connected_components(
        local_components.filter("blocks > 1"), "symbol", "lowest"
    )
    members = checkpoint(
        histories.selectExpr("symbol", "symbol AS lowest", "0L AS links")
        .unionByName(local_components.drop("blocks"))
        .unionByName(
            merged_components.selectExpr(
                "node AS symbol", "root AS lowest", "0L AS links"
            )
        )
        .groupBy("symbol")
        .agg(F.expr("min(lowest) AS group_symbol"), F.expr("sum(links) AS links"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "links"
    )


def _get_listed_return_histories(
    bars: DataFrame, listings: DataFrame, block_size: int
) -> DataFrame:
    """Get listed symbols' return histories with ``industry`` and its number of ``blocks`` (null if no industry)."""
    block_counts = listings.groupBy("industry").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return collect_return_histories(bars).join(
        listings.select("symbol", "industry").join(block_counts, "industry", "left"),
        "symbol",
    )


def _group_by_tile(histories: DataFrame) -> GroupedData:
    """Replicate each symbol to every tile in its industry that includes its block, then group by tile."""
    tile_keys = ["industry", "low_block", "high_block"]
    return (
        histories.filter(
            f"industry IS NOT NULL AND size(days) >= {MIN_RETURN_OBSERVATIONS}"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(symbol), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other_block",
        )
        .selectExpr(
            "*",
            "least(block, other_block) AS low_block",
            "greatest(block, other_block) AS high_block",
        )
        .repartition(get_partition_count(histories), *tile_keys)
        .groupBy(*tile_keys)
    )


def _correlate(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices, the common date count and the correlation for each pair with a defined correlation."""
    returns = build_return_matrix(tile, missing=np.nan)
    block_ids = tile["block"].to_numpy()
    row_idx, col_idx = (
        np.flatnonzero(block_ids == tile[block_col][0].as_py())
        for block_col in ("low_block", "high_block")
    )

    observed = np.isfinite(returns).astype(float)
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    counts = observed[row_idx] @ observed[col_idx].T
    pair_mask = (counts >= MIN_RETURN_OBSERVATIONS) & (
        (block_ids[row_idx, None] != block_ids[col_idx]) | (row_idx[:, None] < col_idx)
    )

    def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[row_idx] @ right[col_idx].T)[pair_mask]

    first_idx, second_idx = (
        indices[selected]
        for indices, selected in zip((row_idx, col_idx), np.nonzero(pair_mask))
    )
    counts = counts[pair_mask]
    sums = np.stack([pairwise_dot(centred, observed), pairwise_dot(observed, centred)])
    sum_sq = np.stack(
        [pairwise_dot(centred**2, observed), pairwise_dot(observed, centred**2)]
    )
    sum_sq_dev = sum_sq - sums**2 / counts
    covariance = pairwise_dot(centred, centred) - sums[0] * sums[1] / counts

    # Catastrophic cancellation makes zero and near-zero variance indistinguishable, so recompute from the returns.
    for pair_idx in np.flatnonzero((sum_sq_dev < 1e-6 * sum_sq).any(axis=0)):
        pair_returns = returns[[first_idx[pair_idx], second_idx[pair_idx]]]
        pair_returns = centre_rows(
            pair_returns[:, np.isfinite(pair_returns).all(axis=0)]
        )
        sum_sq_dev[:, pair_idx], covariance[pair_idx] = (pair_returns**2).sum(
            axis=1
        ), pair_returns[0] @ pair_returns[1]

    has_variance = (sum_sq_dev > 0).all(axis=0)
    correlation = covariance[has_variance] / np.sqrt(sum_sq_dev[:, has_variance]).prod(
        axis=0
    )
    return (
        first_idx[has_variance],
        second_idx[has_variance],
        counts[has_variance].astype(np.int64),
        correlation.clip(-1, 1),
    )


def _label_components(
    num_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node in its component, given edge endpoints ``first`` and ``second``."""
    labels = np.arange(num_nodes)
    while (labels[first] != labels[second]).any():
        np.minimum.at(labels, first, labels[second])
        np.minimum.at(labels, second, labels[first])
        labels = labels[labels]
    return labels
