"""Return and risk queries for symbols, industries and user portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import correlation, portfolios, reinvestment, series
from marketframe.plans.defaults import DAILY_LIMIT, LOOKBACK_AS_OF
from marketframe.sources.tables import read_table


def lookback_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by growth over one-, two- and four-year lookback periods."""
    return series.lookback_growth(
        read_table(spark, data_dir, "daily_bars"), LOOKBACK_AS_OF, (1, 2, 4)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trend and volatility over a rolling window of 20 returns."""
    return series.rolling_volatility(read_table(spark, data_dir, "daily_bars"))


def symbol_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return series.symbol_drawdowns(read_table(spark, data_dir, "daily_bars"))


def stop_and_reenter_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each symbol's round-trip trades with a 10% trailing stop."""
    return series.simulate_stop_and_reenter_trades(
        read_table(spark, data_dir, "daily_bars")
    )


def industry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between symbols in the same industry."""
    bars = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "listings")
    return correlation.industry_correlations(bars, listings)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated symbols that act as a single risk exposure."""
    bars = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "listings")
    return correlation.comovement_groups(bars, listings)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the greedy strategy on each portfolio's symbols and date range."""
    return portfolios.portfolio_backtest(
        *_read_portfolios_and_bars(spark, data_dir), DAILY_LIMIT
    )


def portfolio_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bootstrap benchmark for each portfolio's symbols, capital and date range."""
    return portfolios.portfolio_bootstrap(*_read_portfolios_and_bars(spark, data_dir))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's historical value at risk and expected shortfall."""
    return portfolios.compute_value_at_risk(*_read_portfolios_and_bars(spark, data_dir))


def value_at_risk_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each portfolio's loss exceeded its trailing value at risk."""
    return portfolios.count_value_at_risk_breaches(
        *_read_portfolios_and_bars(spark, data_dir)
    )


def portfolio_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's monthly value under a buy-and-hold strategy."""
    return portfolios.compute_buy_and_hold_value(
        *_read_portfolios_and_bars(spark, data_dir)
    )


def stop_loss_plateau_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holding's exit date, triggered by a stop loss or a plateau in gains."""
    return portfolios.find_stop_loss_plateau_exits(
        *_read_portfolios_and_bars(spark, data_dir)
    )


def reinvestment_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's final value distribution from 100 trials that reinvest sale proceeds in a random stock."""
    return reinvestment.reinvestment_trials(
        *_read_portfolios_and_bars(spark, data_dir), trials=100
    )


def _read_portfolios_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "portfolios"), read_table(
        spark, data_dir, "daily_bars"
    )
