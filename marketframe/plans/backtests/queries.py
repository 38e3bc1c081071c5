"""Greedy strategy backtest queries, from daily gainers to per-scenario totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.jobs.comparison import run_backtest
from marketframe.operators import backtest, bars
from marketframe.operators.calendar import filter_recent_bars
from marketframe.plans.defaults import DAILY_LIMIT, TRADING_WINDOW
from marketframe.plans.staging import stage_stored_quotes
from marketframe.sources.tables import read_table


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each scenario on the stored quotes, trading on the date before the signal (look-ahead bias)."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return run_backtest(
        scenarios, stage_stored_quotes(spark, data_dir), trade_on="previous"
    )


def momentum_backtest_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each scenario on the stored quotes, trading on the date after the signal."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return run_backtest(
        scenarios, stage_stored_quotes(spark, data_dir), trade_on="next"
    )


def gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars selected by the strategy, with their price gain."""
    return bars.filter_gainers(_read_valid_bars(spark, data_dir)).select(
        "bar_id", "symbol", "trade_date", "change"
    )


def gross_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross return factor of each bar."""
    return bars.with_gross_factor(_read_valid_bars(spark, data_dir)).select(
        "bar_id", "symbol", "trade_date", "factor"
    )


def daily_gain_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth and the total gain used to normalize allocation weights."""
    return backtest.daily_gain_total(_read_valid_bars(spark, data_dir))


def allocate_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the strategy's positions, trading on the date before the signal."""
    return backtest.allocate_proportional(
        _read_valid_bars(spark, data_dir),
        DAILY_LIMIT,
        TRADING_WINDOW,
        trade_on="previous",
    )


def allocate_proportional_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the strategy's positions, trading on the date after the signal."""
    return backtest.allocate_proportional(
        _read_valid_bars(spark, data_dir), DAILY_LIMIT, TRADING_WINDOW, trade_on="next"
    )


def value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade list for ``allocate_proportional``."""
    return _build_trade_list(spark, data_dir, trade_on="previous")


def value_positions_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade list for ``allocate_proportional_next``."""
    return _build_trade_list(spark, data_dir, trade_on="next")


def daily_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's daily cost and gross value, trading on the date before the signal."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return backtest.daily_portfolio_value(
        _read_valid_bars(spark, data_dir), scenarios, trade_on="previous"
    )


def daily_portfolio_value_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's daily cost and gross value, trading on the date after the signal."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return backtest.daily_portfolio_value(
        _read_valid_bars(spark, data_dir), scenarios, trade_on="next"
    )


def total_gross_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``daily_portfolio_value`` for each scenario."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return backtest.total_gross_value(
        _read_valid_bars(spark, data_dir), scenarios, trade_on="previous"
    )


def invested_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of active days and the total capital invested for each scenario."""
    scenarios = read_table(spark, data_dir, "scenarios")
    return backtest.invested_capital(
        _read_valid_bars(spark, data_dir), scenarios, trade_on="previous"
    )


def _build_trade_list(
    spark: SparkSession, data_dir: str, *, trade_on: str
) -> DataFrame:
    recent_bars = filter_recent_bars(_read_valid_bars(spark, data_dir), TRADING_WINDOW)
    positions = backtest.allocate_proportional(
        recent_bars, DAILY_LIMIT, TRADING_WINDOW, trade_on=trade_on
    )
    return backtest.value_positions(positions, recent_bars)


def _read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
