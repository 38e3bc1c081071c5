"""Queries that build benchmarks by resampling trading dates and compare them with the backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.jobs import comparison
from marketframe.operators import benchmark, report, resampling
from marketframe.operators.backtest import MEAN_FACTOR
from marketframe.operators.bars import filter_valid_bars
from marketframe.operators.calendar import build_trading_calendar
from marketframe.plans.defaults import INGEST_END, INGEST_START, TRADING_WINDOW
from marketframe.plans.staging import stage_stored_quotes
from marketframe.sources import report_files
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the stored quotes: backtest and benchmark each scenario, trading before the signal."""
    paths = stage_stored_quotes(spark, data_dir), new_scratch_path(spark, "comparison")
    return comparison.run_comparison(
        read_table(spark, data_dir, "scenarios"), *paths, trade_on="previous"
    )


def compare_strategies_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job without look-ahead bias, trading on the date after the signal."""
    paths = stage_stored_quotes(spark, data_dir), new_scratch_path(spark, "comparison")
    return comparison.run_comparison(
        read_table(spark, data_dir, "scenarios"), *paths, trade_on="next"
    )


def scenario_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scenario's text report from the stored quotes and parse it back into labels and values."""
    paths = stage_stored_quotes(spark, data_dir), new_scratch_path(spark, "reports")
    lines = comparison.run_reports(
        read_table(spark, data_dir, "scenarios"), *paths, trade_on="previous"
    )
    return report.parse_report(lines)


def feed_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest vendor responses into quote files, then build the comparison and reports."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("feed_lines", "listings", "scenarios")
    )
    paths = new_scratch_path(spark, "quotes"), new_scratch_path(spark, "comparison")
    return comparison.run_feed_to_comparison(
        *inputs, *paths, INGEST_START, INGEST_END, trade_on="previous"
    )


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each scenario's report lines from the bar table."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return report.report_lines(
        benchmark.compare_strategies(
            _read_valid_bars(spark, data_dir), scenarios, trade_on="previous"
        )
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``report_lines`` to one file per scenario and list the reports written."""
    return report_files.write_report(
        report_lines(spark, data_dir), new_scratch_path(spark, "reports")
    )


def equal_weight_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each scenario's capital when equally weighted across the bars of each date in its window."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return benchmark.compute_equal_weight_value(
        _read_valid_bars(spark, data_dir), scenarios, trade_on="previous"
    )


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of ``equal_weight_value``, counting each date once to avoid sampling noise."""
    return benchmark.compute_value_percentiles(equal_weight_value(spark, data_dir))


def bootstrap_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 100 reproducible bootstrap samples of the latest 1,000 trading dates."""
    calendar = build_trading_calendar(
        _read_valid_bars(spark, data_dir), MEAN_FACTOR, window=TRADING_WINDOW
    )
    return resampling.bootstrap_dates(calendar, replicates=100).select(
        "replicate", "trade_date", "weight", "mean_factor"
    )


def bootstrap_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's bootstrapped equal-weight benchmark from the stored quotes."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return comparison.run_benchmark(
        scenarios, stage_stored_quotes(spark, data_dir), trade_on="previous", seed=42
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for each benchmark percentile from 1,000 bootstrap replicates."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return resampling.bootstrap_intervals(
        _read_valid_bars(spark, data_dir), scenarios, replicates=1000
    )


def bootstrap_to_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the number of bootstrap replicates each scenario needs for its lower quartile to converge."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return resampling.bootstrap_to_precision(
        _read_valid_bars(spark, data_dir), scenarios, target_error=0.00002
    )


def bootstrap_strategy_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, for each year, whether the greedy strategy significantly outperforms equal weighting."""
    return resampling.bootstrap_strategy_edge(
        read_table(spark, data_dir, "daily_bars"), replicates=1000
    )


def block_bootstrap_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the benchmark over weekly, monthly and yearly horizons with a five-day block bootstrap."""
    return resampling.block_bootstrap_horizon(
        read_table(spark, data_dir, "daily_bars"), (5, 20, 250), trials=100_000
    )


def _read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
