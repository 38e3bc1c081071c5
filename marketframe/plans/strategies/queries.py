"""Queries for greedy strategy variants and performance attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import attribution, cross_section, series, variants
from marketframe.operators.bars import filter_valid_bars
from marketframe.plans.defaults import DAILY_LIMIT, TRADING_WINDOW
from marketframe.sources.tables import read_table

PORTFOLIO_SIZES = (1, 3, 10, 100)


def backtest_rule_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scenario's sensitivity to look-ahead bias, adjusted prices and absolute weighting."""
    return variants.backtest_rule_grid(
        _read_bars(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )


def top_gainers_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying only each day's top 1, 3, 10 or 100 gainers."""
    return variants.top_gainers_backtest(
        _read_bars(spark, data_dir), PORTFOLIO_SIZES, DAILY_LIMIT, TRADING_WINDOW
    )


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's number of top gainers using the trailing year and score it out of sample."""
    return variants.run_walk_forward_selection(
        _read_bars(spark, data_dir), PORTFOLIO_SIZES
    )


def holding_period_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding periods of 1, 5 and 20 trading dates, aggregated by year."""
    return variants.backtest_holding_periods(
        _read_bars(spark, data_dir), (1, 5, 20), DAILY_LIMIT
    )


def standing_fund_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve for an initial capital of 10,000, fully reinvested every day."""
    return variants.compute_equity_curve(_read_bars(spark, data_dir), fund=10_000.0)


def random_basket_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 200 random baskets of four symbols."""
    bars = _read_bars(spark, data_dir)
    return variants.backtest_random_baskets(
        bars, DAILY_LIMIT, TRADING_WINDOW, trials=200, basket_size=4
    )


def capped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily allocations with each position capped at twice the equal-weight share."""
    return cross_section.capped_allocation(
        _read_bars(spark, data_dir), DAILY_LIMIT, cap_multiple=2.0
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest totals for every possible window length."""
    return attribution.window_length_sweep(
        filter_valid_bars(_read_bars(spark, data_dir)), DAILY_LIMIT
    )


def rolling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the greedy and equal-weight strategies over a rolling window of 400 trading dates."""
    return attribution.rolling_comparison(
        filter_valid_bars(_read_bars(spark, data_dir)), daily_limit=10.0, window=400
    )


def symbol_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scenario's invested capital and gross value by symbol."""
    return attribution.symbol_attribution(
        filter_valid_bars(_read_bars(spark, data_dir)),
        read_table(spark, data_dir, "scenarios"),
    )


def sector_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the full-history backtest by sector and year, with subtotals."""
    listings = read_table(spark, data_dir, "listings")
    return attribution.sector_year_rollup(
        filter_valid_bars(_read_bars(spark, data_dir)), listings, DAILY_LIMIT
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-day returns across momentum quintiles to test whether top performers keep outperforming."""
    return cross_section.momentum_quintiles(_read_bars(spark, data_dir))


def gainer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive trading dates on which the strategy selects the same symbol."""
    return series.gainer_streaks(_read_bars(spark, data_dir))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")
