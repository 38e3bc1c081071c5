"""Queries that build trading calendars and filter or group bars by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.jobs import exports
from marketframe.operators import calendar, cross_section, periods, quotes
from marketframe.operators.bars import filter_valid_bars
from marketframe.plans.defaults import (
    INGEST_END,
    INGEST_START,
    LOOKBACK_AS_OF,
    TRADING_WINDOW,
)
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars within the ingest period (bounds exclusive), including invalid bars."""
    return quotes.filter_date_range(
        _read_bars(spark, data_dir), INGEST_START, INGEST_END
    )


def filter_lookback_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars in a one-year lookback from a leap day, including invalid bars."""
    return quotes.filter_lookback_years(
        _read_bars(spark, data_dir), LOOKBACK_AS_OF, years=1
    )


def daily_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the valid bars into one nested row per trading date."""
    return cross_section.build_daily_cross_section(
        filter_valid_bars(_read_bars(spark, data_dir))
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bars globally sorted by descending date and return each bar's position in the export."""
    exported = exports.export_newest_first(
        _read_bars(spark, data_dir), new_scratch_path(spark, "export")
    )
    return exported.drop("open_price", "adj_close")


def latest_trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 trading dates."""
    return calendar.get_latest_trading_dates(
        filter_valid_bars(_read_bars(spark, data_dir)), TRADING_WINDOW
    )


def rank_trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trading dates, most recent first."""
    return calendar.rank_trading_dates(
        filter_valid_bars(_read_bars(spark, data_dir)).select("trade_date").distinct()
    )


def restrict_to_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars for the latest 1,000 trading dates."""
    return calendar.restrict_to_window(
        filter_valid_bars(_read_bars(spark, data_dir)),
        latest_trading_dates(spark, data_dir),
    )


def adjacent_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each signal date in the window to the previous trading date."""
    return calendar.map_signal_to_trade_dates(
        _build_window_calendar(spark, data_dir), trade_on="previous"
    )


def adjacent_trading_date_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each signal date in the window to the next trading date."""
    return calendar.map_signal_to_trade_dates(
        _build_window_calendar(spark, data_dir), trade_on="next"
    )


def scenario_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scenario's trading calendar, with each date's rank and adjacent trading dates."""
    trading_calendar = calendar.build_trading_calendar(
        filter_valid_bars(_read_bars(spark, data_dir))
    )
    return calendar.scenario_windows(
        trading_calendar, read_table(spark, data_dir, "scenarios")
    )


def trading_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of each scenario's window."""
    return calendar.get_trading_period(scenario_windows(spark, data_dir))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars").select(
        "bar_id", "symbol", "trade_date", "open_price", "adj_close"
    )


def _build_window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.build_trading_calendar(
        filter_valid_bars(_read_bars(spark, data_dir)), window=TRADING_WINDOW
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly, monthly and yearly bars, accounting for stock splits within a period."""
    return periods.aggregate_period_bars(read_table(spark, data_dir, "daily_bars"))
