"""Bootstrap resampling of trading dates to estimate sampling uncertainty.

Bars are first aggregated to one value per date, so the cost of a replicate does not depend on the
number of symbols. Replicates are then distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.draws import (
    DEFAULT_SEED,
    unpack_draw_matrix,
    pack_draws,
    poisson_weight,
    poisson_weight_matrix,
)
from marketframe.functions.percentiles import (
    REPORT_LEVELS,
    percentile_column_name,
    sorted_percentile,
)
from marketframe.functions.prices import FACTOR
from marketframe.operators.backtest import (
    MEAN_FACTOR,
    capital_columns,
    scenario_days,
    trading_days,
)
from marketframe.operators.bars import SIGNAL_PRICES, compute_daily_growth
from marketframe.operators.calendar import (
    join_scenario_windows,
    build_trading_calendar,
    max_window_length,
)
from marketframe.operators.partitioning import get_partition_count
from marketframe.operators.variants import compute_reinvested_growth
from marketframe.sources.scratch import checkpoint

# Lower and upper quantiles of a 95% confidence interval.
LOW_SHARE, HIGH_SHARE = 0.025, 0.975

# Standard errors below this threshold are floating-point noise and are treated as zero.
ERROR_TOLERANCE = 1e-12

# Maximum number of replicates whose weights a task holds in memory at once.
REPLICATE_BATCH_SIZE = 256


def bootstrap_dates(
    days: DataFrame, replicates: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample a one-row-per-date table, returning one row per ``replicate`` and sampled date with its ``weight``."""
    weight = poisson_weight(seed, "replicate", "trade_date").cast("long")
    return (
        days.repartition(get_partition_count(days), "trade_date")
        .selectExpr(f"explode(sequence(0, {replicates - 1})) AS replicate", "*")
        # explode() blocks predicate pushdown, which would evaluate the hash twice.
        .withColumn("weight", F.explode(F.array(weight)))
        .filter("weight > 0")
    )


def compute_replicate_percentiles(
    days: DataFrame,
    windows: DataFrame,
    replicates: range,
    levels: Sequence[int],
    seed: int,
) -> DataFrame:
    """Compute percentiles of the sampled ``mean_factor`` per replicate and ``window_length``, skipping empty samples.

    Replicates are partitioned across tasks, and every task receives the calendar sorted by value. A replicate
    hashes each date once, regardless of the number of windows, and samples are never sorted or shuffled.
    The number of distinct window lengths is bounded by the number of dates.
    """
    calendar = (
        days.select("trade_date", "recency", "mean_factor")
        .toArrow()
        .sort_by("mean_factor")
    )
    dates, recencies, factors = (
        calendar[name].to_numpy() for name in calendar.column_names
    )
    window_lengths = windows.agg(F.collect_set("window_length")).first()[0]
    column_names = [percentile_column_name(level) for level in levels]

    def resample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), REPLICATE_BATCH_SIZE):
                replicate_ids = (
                    batch["id"].slice(start, REPLICATE_BATCH_SIZE).to_numpy()
                )
                weights = poisson_weight_matrix(
                    batch["draws"].slice(start, REPLICATE_BATCH_SIZE)
                )
                for length in window_lengths:
                    in_window = recencies < length
                    has_samples = weights[:, in_window].any(axis=1)
                    percentiles = _compute_weighted_percentiles(
                        factors[in_window], weights[has_samples][:, in_window], levels
                    )
                    keys = [
                        np.full(has_samples.sum(), length),
                        replicate_ids[has_samples],
                    ]
                    yield pa.record_batch(
                        [*keys, *percentiles],
                        ["window_length", "replicate", *column_names],
                    )

    schema = ", ".join(
        [
            "window_length BIGINT",
            "replicate BIGINT",
            *(f"{name} DOUBLE" for name in column_names),
        ]
    )
    replicates_df = days.sparkSession.range(replicates.start, replicates.stop)
    return replicates_df.withColumn("draws", pack_draws(seed, "id", dates)).mapInArrow(
        resample, schema
    )


def bootstrap_intervals(
    bars: DataFrame, scenarios: DataFrame, replicates: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the bootstrap mean and 95% confidence interval per scenario and reported benchmark percentile."""
    days = checkpoint(
        trading_days(bars, trade_on="previous", window=max_window_length(scenarios))
    )
    scenario_capital = checkpoint(
        scenario_days(days, scenarios)
        .groupBy("scenario_id")
        .agg(F.count("*").alias("window_length"), *capital_columns())
    )
    # Negative capital reverses the order of the values, so it uses the complementary percentile.
    levels = sorted({*REPORT_LEVELS, *(100 - level for level in REPORT_LEVELS)})
    stack_args = ", ".join(
        f"{level}, invested * if(invested < 0, {percentile_column_name(100 - level)}, {percentile_column_name(level)})"
        for level in REPORT_LEVELS
    )
    interval = f"percentile(value, array({LOW_SHARE}, {HIGH_SHARE}))"
    return (
        scenario_capital.join(
            compute_replicate_percentiles(
                days, scenario_capital, range(replicates), levels, seed
            ),
            "window_length",
            "left",
        )
        .selectExpr(
            "scenario_id",
            f"stack({len(REPORT_LEVELS)}, {stack_args}) AS (percent_level, value)",
        )
        .groupBy("scenario_id", "percent_level")
        .agg(
            F.expr("count(value) AS replicates"),
            F.expr("avg(value) AS mean_value"),
            F.expr(f"{interval}[0] AS low_value"),
            F.expr(f"{interval}[1] AS high_value"),
        )
    )


def bootstrap_to_precision(
    bars: DataFrame,
    scenarios: DataFrame,
    target_error: float,
    step: int = 100,
    max_replicates: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add replicates until the standard error of each scenario's mean lower quartile is at most ``target_error``.

    A scenario is reported at the first multiple of ``step`` replicates where it converges, or else at
    ``max_replicates``. Replicates are generated in increasingly large batches for unconverged scenarios.
    """
    if not 0 < step <= max_replicates:
        raise ValueError("step must lie between 1 and max_replicates")
    days = checkpoint(
        build_trading_calendar(bars, MEAN_FACTOR, window=max_window_length(scenarios))
    )
    windows = checkpoint(
        join_scenario_windows(days, scenarios)
        .groupBy("scenario_id")
        .agg(F.count("*").alias("window_length"))
    )
    pending, batches, replicate_count = windows, [], 0
    while replicate_count == 0 or (
        replicate_count < max_replicates and not pending.isEmpty()
    ):
        batch = range(
            replicate_count, min(max(5 * replicate_count, 10 * step), max_replicates)
        )
        batches.append(
            checkpoint(compute_replicate_percentiles(days, pending, batch, [25], seed))
        )
        replicate_count = batch.stop
        quartiles = reduce(DataFrame.unionByName, batches)
        estimates = checkpoint(
            _select_early_stopping_estimates(
                quartiles, windows, replicate_count, step, target_error
            )
        )
        pending = estimates.filter("NOT converged")
    return windows.join(estimates, "window_length").drop("window_length")


def bootstrap_strategy_edge(
    bars: DataFrame, replicates: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the yearly ratio of greedy to equal-weight growth, with a paired bootstrap 95% confidence interval."""
    days = checkpoint(
        compute_reinvested_growth(bars, SIGNAL_PRICES, FACTOR)
        .filter("greedy_growth IS NOT NULL")
        .selectExpr("*", "year(trade_date) AS trade_year")
    )
    interval = f"percentile(edge, array({LOW_SHARE}, {HIGH_SHARE}))"
    intervals = (
        bootstrap_dates(days, replicates, seed)
        .groupBy("trade_year", "replicate")
        .agg(F.expr("sum(weight * greedy_growth) / sum(weight * equal_growth) AS edge"))
        .groupBy("trade_year")
        .agg(
            F.expr(f"{interval}[0] AS edge_low"), F.expr(f"{interval}[1] AS edge_high")
        )
    )
    yearly_estimates = days.groupBy("trade_year").agg(
        F.expr("count(*) AS active_days"),
        F.expr("sum(greedy_growth) / sum(equal_growth) AS edge"),
    )
    return yearly_estimates.join(intervals, "trade_year", "left")


def block_bootstrap_horizon(
    bars: DataFrame,
    horizons: Sequence[int],
    trials: int,
    block_days: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate equal-weight market growth over each horizon with a moving block bootstrap.

    Blocks of consecutive dates preserve the serial dependence that sampling individual dates would lose.
    """
    if any(horizon % block_days for horizon in horizons):
        raise ValueError(f"every horizon must be a multiple of {block_days} days")
    block_window = Window.orderBy("trade_date").rowsBetween(0, block_days - 1)
    blocks = (
        compute_daily_growth(bars)
        .groupBy("trade_date")
        .agg(F.avg("growth").alias("growth"))
        .select(
            "trade_date",
            F.product("growth").over(block_window).alias("growth"),
            F.count("*").over(block_window).alias("days"),
        )
        .filter(F.col("days") == block_days)
    )
    block_growths = blocks.toArrow().sort_by("trade_date")["growth"].to_numpy()

    def simulate_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = unpack_draw_matrix(batch["draws"])
            paths = block_growths[draws % len(block_growths)].cumprod(axis=1)
            for horizon in horizons:
                outcomes = paths[:, horizon // block_days - 1]
                yield pa.record_batch(
                    [np.full(len(batch), horizon, np.int32), outcomes],
                    ["horizon_days", "outcome"],
                )

    return (
        bars.sparkSession.range(trials if len(block_growths) else 0)
        .select(
            pack_draws(seed, "id", range(max(horizons) // block_days)).alias("draws")
        )
        .mapInArrow(simulate_paths, "horizon_days INT, outcome DOUBLE")
        .groupBy("horizon_days")
        .agg(
            F.expr("avg(outcome) AS mean_growth"),
            F.expr("sort_array(collect_list(outcome)) AS outcomes"),
        )
        .select(
            "horizon_days",
            "mean_growth",
            *(
                sorted_percentile("outcomes", level).alias(
                    percentile_column_name(level)
                )
                for level in (*REPORT_LEVELS, 1)
            ),
        )
    )


def _compute_weighted_percentiles(
    values: np.ndarray, weights: np.ndarray, levels: Sequence[int]
) -> list[np.ndarray]:
    """Compute percentiles of the presorted ``values`` for each level and each row of frequency ``weights``."""
    cumulative_weights = weights.cumsum(axis=1)
    percentiles = []
    for level in levels:
        position = level / 100 * (cumulative_weights[:, -1:] - 1)
        lower, upper = (
            values[(cumulative_weights > rank).argmax(axis=1)]
            for rank in (np.floor(position), np.ceil(position))
        )
        percentiles.append(lower + position[:, 0] % 1 * (upper - lower))
    return percentiles


def _select_early_stopping_estimates(
    quartiles: DataFrame,
    windows: DataFrame,
    replicate_count: int,
    step: int,
    target_error: float,
) -> DataFrame:
    """Return each window length's estimate at the first converged step, falling back to all replicates."""
    # A placeholder row per step ensures it is evaluated even if none of its replicates sampled a date.
    placeholders = (
        windows.select("window_length")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, {replicate_count - 1}, {step})) AS replicate"
        )
    )
    cumulative_window = "(PARTITION BY window_length ORDER BY replicates)"
    return (
        quartiles.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"int(least((replicate div {step} + 1) * {step}, {replicate_count})) AS replicates",
        )
        .selectExpr(
            "window_length",
            "replicates",
            f"avg(p25) OVER {cumulative_window} AS estimate",
            f"try_divide(stddev_samp(p25) OVER {cumulative_window}, sqrt(count(p25) OVER {cumulative_window})) AS std_error",
        )
        .withColumn(
            "std_error",
            F.when(F.col("std_error") < ERROR_TOLERANCE, 0.0).otherwise(
                F.col("std_error")
            ),
        )
        .withColumn(
            "converged", F.coalesce(F.col("std_error") <= target_error, F.lit(False))
        )
        .filter(f"converged OR replicates = {replicate_count}")
        .groupBy("window_length")
        .agg(F.expr("min(struct(replicates, converged, estimate, std_error)) AS stop"))
        .select("window_length", "stop.*")
    )
