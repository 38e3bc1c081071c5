"""Compute the rows to upsert from a table's current rows and incoming data.

Changes are detected by comparing sequence numbers, so merges are idempotent and tolerate
late-arriving data, duplicates and arbitrary batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import is_valid_bar, is_tombstone
from marketframe.operators.bars import filter_valid_bars
from marketframe.operators.partitioning import (
    compute_key_stats,
    get_latest_per_key,
    get_latest_per_step,
)
from marketframe.operators.quotes import parse_archived_bars, parse_vendor_quotes

BAR_KEY = ["symbol", "trade_date"]


def is_valid_update() -> Column:
    """Return true for an update that is a valid bar or a tombstone. All other updates are ignored."""
    return is_valid_bar() | is_tombstone()


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones. Tables retain them, without prices, so an older update cannot restore a deleted bar."""
    return df.filter(~is_tombstone())


def build_initial_bars(bars: DataFrame) -> DataFrame:
    """Build a bar table's initial rows from the most recently loaded valid bar per symbol and date."""
    valid_bars = filter_valid_bars(bars).select(
        *BAR_KEY, "bar_id", "open_price", "adj_close", "volume"
    )
    return get_latest_per_key(valid_bars, BAR_KEY, ["bar_id"]).selectExpr(
        *BAR_KEY,
        "open_price",
        "adj_close",
        "volume",
        "bigint(NULL) AS update_id",
        "'kept' AS outcome",
    )


def get_latest_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid update per symbol and date. Supports batch and update-mode streaming queries."""
    valid_updates = updates.filter(is_valid_update()).select(
        *BAR_KEY, "update_id", "open_price", "adj_close", *extra_columns
    )
    return get_latest_per_key(valid_updates, BAR_KEY, ["update_id"])


def bar_changes(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the ``get_latest_updates`` rows that are new or supersede stored rows, in the bar table's schema."""
    existing = current.selectExpr(
        *BAR_KEY, "update_id AS known_id", "outcome AS known_outcome"
    )
    return (
        winners.join(existing, BAR_KEY, "left")
        .filter("known_id IS NULL OR update_id > known_id")
        .withColumn(
            "outcome",
            F.expr("if(known_outcome IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .select(*current.columns)
    )


def apply_updates(bars: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Return the prices of the bars remaining after all ``updates``. Updates take precedence over loaded bars."""
    output_columns = [*BAR_KEY, "open_price", "adj_close"]
    versions = filter_valid_bars(bars).selectExpr(
        *output_columns, "false AS is_update", "bar_id AS sequence"
    )
    if updates is not None:
        versions = versions.unionByName(
            get_latest_updates(updates).selectExpr(
                *output_columns, "true AS is_update", "update_id AS sequence"
            )
        )
    latest_bars = get_latest_per_step(
        versions,
        ["symbol"],
        "trade_date",
        ["is_update", "sequence"],
        compute_key_stats(bars, "symbol"),
    )
    return drop_tombstones(latest_bars).select(*output_columns)


def build_initial_history(stored_lines: DataFrame) -> DataFrame:
    """Build a quote history's initial rows, keeping the last bar per symbol and date by file name and line number."""
    return (
        parse_archived_bars(stored_lines, "file_name", "line_no")
        .groupBy(*BAR_KEY)
        .agg(F.expr("max(struct(file_name, line_no, open_price, adj_close)) AS bar"))
        .selectExpr(
            *BAR_KEY,
            "bar.open_price",
            "bar.adj_close",
            "bigint(NULL) AS fetch_id",
            "bigint(NULL) AS line_no",
            "bar.open_price AS stored_open",
            "bar.adj_close AS stored_adj_close",
        )
    )


def get_latest_feed_bars(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest valid bar per listed symbol and date, by ``fetch_id`` and then ``line_no``.

    Listings are joined after aggregation, when even a heavily skewed symbol has only one row per date.
    """
    grouped_bars = filter_valid_bars(parse_vendor_quotes(feed)).groupBy(*BAR_KEY)
    latest_bars = grouped_bars.agg(
        F.expr("max(struct(fetch_id, line_no, open_price, adj_close)) AS bar")
    )
    # Use an inner join because Spark would push a semi join below the aggregation.
    return latest_bars.join(listings.select("symbol").distinct(), "symbol").select(
        *BAR_KEY, "bar.*"
    )


def history_changes(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Return the ``get_latest_feed_bars`` rows that are new or supersede stored rows, in the quote history's schema."""
    existing = current.selectExpr(
        *BAR_KEY,
        "struct(fetch_id, line_no) AS known",
        "stored_open",
        "stored_adj_close",
    )
    return (
        newest.join(existing, BAR_KEY, "left")
        .filter("known.fetch_id IS NULL OR struct(fetch_id, line_no) > known")
        .select(*current.columns)
    )


def classify_history_changes(history: DataFrame) -> DataFrame:
    """Classify each quote history bar as kept, inserted, unchanged or updated against the originally stored bar."""
    return history.selectExpr(
        *BAR_KEY,
        "open_price",
        "adj_close",
        "fetch_id",
        """CASE WHEN fetch_id IS NULL THEN 'kept'
                WHEN stored_open IS NULL THEN 'inserted'
                WHEN open_price = stored_open AND adj_close = stored_adj_close THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
