"""Queries that parse vendor feed lines and stored files into validated quotes and typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.jobs import exports, ingest, loading
from marketframe.operators import feed, quotes
from marketframe.plans.defaults import (
    INGEST_END,
    INGEST_START,
    REFRESH_END,
    REFRESH_TIMES,
)
from marketframe.plans.staging import stage_stored_quotes
from marketframe.sources import quote_files
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table

FEED_LINE_COLUMNS = ("fetch_id", "line_no", "symbol", "line")


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one validated CSV per listed symbol from its latest response, and read the quotes back."""
    store_dir = new_scratch_path(spark, "quotes")
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    ingest.ingest_feed(lines, listings, store_dir, INGEST_START, INGEST_END)
    return quotes.parse_stored_quotes(quote_files.read_quotes(spark, store_dir))


def refresh_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fetched symbols' files in the existing store, and list every file before and after the refresh."""
    store_dir = stage_stored_quotes(spark, data_dir, lines_per_piece=None)
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    return ingest.refresh_quote_store(
        lines,
        listings,
        store_dir,
        new_scratch_path(spark, "refresh"),
        INGEST_START,
        REFRESH_END,
    )


def scheduled_quote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay four scheduled refreshes against one store and report each run's changes per file."""
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    paths = new_scratch_path(spark, "quotes"), new_scratch_path(spark, "refresh")
    return ingest.replay_refreshes(
        lines, listings, *paths, INGEST_START, REFRESH_END, REFRESH_TIMES
    )


def load_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored quote files into a typed bar table, quarantining invalid lines."""
    return loading.load_stored_bars(
        spark, stage_stored_quotes(spark, data_dir), new_scratch_path(spark, "load")
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid vendor feed lines and return them with their rejection reasons."""
    return exports.write_quarantine(
        read_table(spark, data_dir, "feed_lines"), new_scratch_path(spark, "quarantine")
    )


def audit_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor requests with the lines received, marking each as failed, empty, rejected, truncated or OK."""
    return feed.audit_fetches(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "feed_lines"),
    )


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listed symbol's latest response to a landing file named after the symbol, and read the lines back."""
    landing_dir = new_scratch_path(spark, "landing")
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    quote_files.land_responses(feed.get_latest_responses(lines, listings), landing_dir)
    return quote_files.read_raw_quotes(spark, landing_dir).select("symbol", "line")


def write_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote files and report, per file, how many lines were written and why the others were dropped."""
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    return ingest.ingest_feed(
        lines, listings, new_scratch_path(spark, "quotes"), INGEST_START, INGEST_END
    )


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all ``*.csv`` files in the store into one DataFrame."""
    return quote_files.read_quotes(spark, stage_stored_quotes(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor feed lines that have exactly nine fields."""
    return quotes.drop_malformed(read_table(spark, data_dir, "feed_lines")).select(
        *FEED_LINE_COLUMNS
    )


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows from the stored lines, regardless of their position in the file."""
    return quotes.drop_headers(read_table(spark, data_dir, "stored_lines"))


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the vendor feed lines to listed symbols."""
    lines = read_table(spark, data_dir, "feed_lines")
    listings = read_table(spark, data_dir, "listings")
    return quotes.select_symbols(lines, listings).select(*FEED_LINE_COLUMNS)


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each vendor quote with its stock symbol and its price change, computed in 32-bit floats."""
    enriched = quotes.enrich_quotes(
        quotes.parse_vendor_quotes(read_table(spark, data_dir, "feed_lines"))
    )
    return enriched.select("fetch_id", "line_no", "stock", "quote_line", "price_change")


def to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parseable stored lines to typed bars, with their source file name and line number."""
    return quotes.to_bars(
        quotes.parse_lines(read_table(spark, data_dir, "stored_lines")),
        "file_name",
        "line_no",
    )
