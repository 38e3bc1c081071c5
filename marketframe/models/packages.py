"""Local search over all symbols for the small equal-weight package with the highest lower-quartile return.

The search starts from the symbols with the best individual scores and applies the best single-symbol swap
until none improves the score. Each pass evaluates every symbol for all window lengths at once and collects
only the best candidate per length to the driver. The number of lengths is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.matrices import build_return_matrix
from marketframe.functions.prices import FACTOR
from marketframe.operators.bars import SIGNAL_PRICES, deduplicate_and_join_calendar
from marketframe.operators.calendar import max_window_length
from marketframe.sources.scratch import checkpoint

SCORE_PERCENTILE = 25
MIN_IMPROVEMENT = 1e-10

# Maps each symbol to its daily factors over a window, newest first; missing bars are filled with 0.
Package = dict[str, np.ndarray]


def best_stock_package(
    bars: DataFrame, scenarios: DataFrame, size: int = 4
) -> DataFrame:
    """Return a ``package`` per scenario that no single swap improves, with its ``score`` and initial ``baseline_score``."""
    recent_bars = deduplicate_and_join_calendar(bars, SIGNAL_PRICES, "recency").filter(
        F.col("recency") < max_window_length(scenarios)
    )
    by_symbol = recent_bars.groupBy("symbol").agg(
        F.expr(f"collect_list(struct(recency, {FACTOR} AS factor)) AS history")
    )
    histories = checkpoint(
        by_symbol.selectExpr(
            "symbol", "history.recency AS days", "history.factor AS moves"
        )
    )
    num_dates = histories.agg(F.expr("coalesce(max(array_max(days)) + 1, 0)")).first()[
        0
    ]
    windows = scenarios.filter(f"trading_window > 0 AND {num_dates} > 0")
    windows = windows.selectExpr(
        "scenario_id", f"least(trading_window, {num_dates}) AS length"
    )

    packages: dict[int, Package] = {
        length: {} for (length,) in windows.select("length").distinct().collect()
    }
    for candidate in _top_swap_candidates(histories, packages, num_dates, keep=size):
        packages[candidate["length"]][candidate["symbol"]] = np.array(
            candidate["factors"]
        )
    baselines = {
        length: _score_package(package) for length, package in packages.items()
    }
    active_packages = packages
    while active_packages:
        candidates = _top_swap_candidates(histories, active_packages, num_dates, keep=1)
        active_packages = {}
        for candidate in candidates:
            if (
                candidate["score"]
                > _score_package(package := packages[candidate["length"]])
                + MIN_IMPROVEMENT
            ):
                del package[candidate["leaving"]]
                package[candidate["symbol"]] = np.array(candidate["factors"])
                active_packages[candidate["length"]] = package

    rows = [
        (length, sorted(package), _score_package(package), baselines[length])
        for length, package in packages.items()
    ]
    schema = "length INT, package ARRAY<STRING>, score DOUBLE, baseline_score DOUBLE"
    return windows.join(
        F.broadcast(bars.sparkSession.createDataFrame(rows, schema)), "length"
    ).drop("length")


def _score_package(package: Package) -> float:
    return float(np.percentile(sum(package.values()) / len(package), SCORE_PERCENTILE))


def _top_swap_candidates(
    histories: DataFrame, packages: dict[int, Package], num_dates: int, keep: int
) -> list[dict]:
    """Return the top ``keep`` swaps per window length, scoring symbols individually if the package is empty."""
    schema = "length BIGINT, score DOUBLE, symbol STRING, leaving STRING, factors ARRAY<DOUBLE>"

    def generate_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        symbols = batch["symbol"].to_pylist()
        factors = build_return_matrix(batch, np.arange(num_dates))
        for length, package in packages.items():
            eligible_rows = np.flatnonzero(
                factors[:, :length].any(axis=1)
                & [symbol not in package for symbol in symbols]
            )
            for removed_symbol in package or [""]:
                retained_sum = sum(
                    values
                    for symbol, values in package.items()
                    if symbol != removed_symbol
                )
                scores = np.percentile(
                    (retained_sum + factors[eligible_rows, :length])
                    / max(len(package), 1),
                    SCORE_PERCENTILE,
                    axis=1,
                )
                for index in np.argsort(-scores, kind="stable")[:keep]:
                    yield length, scores[index], symbols[
                        eligible_rows[index]
                    ], removed_symbol, factors[eligible_rows[index], :length]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(zip(*generate_candidates(batch.sort_by("symbol")))):
                yield pa.record_batch(
                    columns, ["length", "score", "symbol", "leaving", "factors"]
                )

    rank_expr = "row_number() OVER (PARTITION BY length ORDER BY score DESC, symbol, leaving) AS place"
    return (
        histories.mapInArrow(score_batches, schema)
        .selectExpr("*", rank_expr)
        .filter(f"place <= {keep}")
        .toArrow()
        .to_pylist()
    )
