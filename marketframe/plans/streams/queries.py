"""Queries that replay a recorded table through a streaming job and return the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.plans.defaults import DAILY_LIMIT, INGEST_START, REFRESH_END
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table
from marketframe.streaming import bars, feed
from marketframe.streaming.job import replay


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming quotes for listed symbols and append them exactly once."""
    lines = _replay_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    return feed.stream_quote_ingest(
        lines, listings, new_scratch_path(spark, "quotes"), INGEST_START, REFRESH_END
    ).catch_up()


def stream_request_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request received a quote within five minutes."""
    requests = _replay_table(spark, data_dir, "fetch_log")
    lines = _replay_table(spark, data_dir, "feed_lines")
    return feed.request_timeouts(
        requests, lines, new_scratch_path(spark, "timeouts")
    ).catch_up()


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar in the update stream."""
    return bars.current_bars(
        _replay_table(spark, data_dir, "bar_updates"), new_scratch_path(spark, "bars")
    ).catch_up()


def stream_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy list for each date, updated as that date's bars change."""
    updates = _replay_table(spark, data_dir, "bar_updates")
    listings = read_table(spark, data_dir, "listings")
    return bars.daily_signals(
        updates, listings, new_scratch_path(spark, "signals"), DAILY_LIMIT
    ).catch_up()


def stream_running_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-day backtest's daily and running totals, updated as bars and corrections arrive."""
    updates = _replay_table(spark, data_dir, "bar_updates")
    return bars.stream_backtest_ledger(
        updates, new_scratch_path(spark, "ledger"), DAILY_LIMIT
    ).catch_up()


def stream_update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, duplicate, invalid and late updates in the live feed."""
    return bars.update_lateness(
        _replay_table(spark, data_dir, "bar_updates"),
        new_scratch_path(spark, "lateness"),
    ).catch_up()


def stream_portfolio_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for portfolios with a daily loss of more than 2%."""
    updates = _replay_table(spark, data_dir, "bar_updates")
    portfolios = read_table(spark, data_dir, "portfolios")
    return bars.portfolio_loss_alerts(
        updates, portfolios, new_scratch_path(spark, "alerts")
    ).catch_up()


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(
        read_table(spark, data_dir, table_name),
        table_name,
        new_scratch_path(spark, "replay"),
    )
