"""Queries that fit models or compute sketch-based approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.models import (
    clusters,
    factors,
    forecasts,
    loss_trials,
    minimum_variance,
    packages,
    regimes,
)
from marketframe.operators import sketches
from marketframe.operators.bars import filter_valid_bars
from marketframe.sources.tables import read_table

TRAIN_BEFORE = "2023-04-01"


def market_beta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta and idiosyncratic risk."""
    return factors.market_beta_model(read_table(spark, data_dir, "daily_bars"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's loading on the dominant common factor."""
    return factors.market_factor_loadings(read_table(spark, data_dir, "daily_bars"))


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights for each portfolio."""
    portfolios = read_table(spark, data_dir, "portfolios")
    bars = read_table(spark, data_dir, "daily_bars")
    return minimum_variance.minimum_variance_weights(portfolios, bars)


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by return and risk."""
    return clusters.symbol_risk_clusters(read_table(spark, data_dir, "daily_bars"))


def next_day_gain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's probability of a next-day gain for dates after the training period."""
    return forecasts.next_day_gain_model(
        read_table(spark, data_dir, "daily_bars"), TRAIN_BEFORE
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the magnitude of each symbol's next return for dates after the training period."""
    return forecasts.volatility_forecast(
        read_table(spark, data_dir, "daily_bars"), TRAIN_BEFORE
    )


def loss_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 5% quantile of each portfolio's daily return."""
    portfolios = read_table(spark, data_dir, "portfolios")
    bars = read_table(spark, data_dir, "daily_bars")
    return forecasts.loss_quantile_model(portfolios, bars, TRAIN_BEFORE)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date as calm or turbulent and flag whether it matches the current regime."""
    return regimes.market_regimes(read_table(spark, data_dir, "daily_bars"))


def regime_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's benchmark, resampling only dates that match the current regime."""
    bars = read_table(spark, data_dir, "daily_bars")
    scenarios = read_table(spark, data_dir, "scenarios")
    return regimes.regime_benchmark(bars, scenarios, trade_on="previous")


def approx_factor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the bars' daily gross return factors, per year and overall."""
    bars = filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
    return sketches.approx_factor_percentiles(bars, (99, 75, 50, 25, 1))


def approx_distinct_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols the strategy buys per month, per year and overall."""
    return sketches.approx_distinct_gainers(
        filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: symbols that account for at least 1% of vendor feed lines."""
    return sketches.approx_heavy_symbols(read_table(spark, data_dir, "feed_lines"))


def monte_carlo_portfolio_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's one-month loss by Monte Carlo simulation of correlated returns fitted to history."""
    portfolios = read_table(spark, data_dir, "portfolios")
    bars = read_table(spark, data_dir, "daily_bars")
    return loss_trials.monte_carlo_portfolio_loss(portfolios, bars)


def best_stock_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a locally optimal four-symbol basket per scenario, where no single swap improves the lower quartile."""
    bars = read_table(spark, data_dir, "daily_bars")
    scenarios = read_table(spark, data_dir, "scenarios")
    return packages.best_stock_package(bars, scenarios)
