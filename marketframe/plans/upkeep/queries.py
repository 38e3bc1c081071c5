"""Queries that merge new data into stored tables and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.jobs import exports, maintenance, publishing
from marketframe.operators import quality
from marketframe.operators.bars import filter_valid_bars
from marketframe.operators.quotes import BAR_COLUMNS, parse_archived_bars
from marketframe.plans.defaults import DAILY_LIMIT
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table


def merge_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into the stored history, so a truncated download does not drop any dates."""
    stored_lines, feed_lines, listings = (
        read_table(spark, data_dir, name)
        for name in ("stored_lines", "feed_lines", "listings")
    )
    return maintenance.merge_quote_history(
        stored_lines, feed_lines, listings, new_scratch_path(spark, "history")
    )


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vendor revision of each quote and the range of fetches for which it was current."""
    return exports.write_quote_revisions(
        read_table(spark, data_dir, "feed_lines"), new_scratch_path(spark, "revisions")
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar table after applying all inserts, corrections and deletes."""
    bars = read_table(spark, data_dir, "daily_bars")
    updates = read_table(spark, data_dir, "bar_updates")
    return maintenance.upsert_daily_bars(bars, updates, new_scratch_path(spark, "bars"))


def publish_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bars as monthly files before and after all updates, and return monthly totals per edition."""
    bars = read_table(spark, data_dir, "daily_bars")
    updates = read_table(spark, data_dir, "bar_updates")
    tables_dir = new_scratch_path(spark, "bars")
    output_dir = new_scratch_path(spark, "published")
    initial_totals = publishing.publish_bars(
        maintenance.upsert_daily_bars(bars, updates.limit(0), tables_dir),
        output_dir,
        edition=1,
    )
    return initial_totals.union(
        publishing.publish_bars(
            maintenance.upsert_daily_bars(bars, updates, tables_dir),
            output_dir,
            edition=2,
        )
    )


def update_backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily backtest ledger after recomputing only the dates affected by the updates."""
    bars = read_table(spark, data_dir, "daily_bars")
    updates = read_table(spark, data_dir, "bar_updates")
    return maintenance.update_backtest_ledger(
        bars, updates, new_scratch_path(spark, "ledger"), DAILY_LIMIT
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify symbols as current, stale, missing or unlisted across the quote files and the bar table."""
    archived_bars = parse_archived_bars(read_table(spark, data_dir, "stored_lines"))
    valid_bars = filter_valid_bars(read_table(spark, data_dir, "daily_bars")).select(
        *BAR_COLUMNS
    )
    return quality.compute_universe_coverage(
        read_table(spark, data_dir, "listings"), archived_bars.unionByName(valid_bars)
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bars against the backtest's assumptions and return each violation."""
    return exports.write_breaches(
        read_table(spark, data_dir, "daily_bars"), new_scratch_path(spark, "breaches")
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of trading days on which missing bars would leave a symbol's positions unfilled."""
    return quality.find_missing_bar_gaps(read_table(spark, data_dir, "daily_bars"))


def restate_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate open prices for later dividends and splits, and check the vendor's own adjustment."""
    return quality.restate_adjusted_prices(read_table(spark, data_dir, "daily_bars"))
