"""Streaming jobs for vendor requests and response lines.

A line may be redelivered arbitrarily late, and there are far too many to keep in the state store.
These jobs are stateless: each batch reads the output tables, filtered to ranges covering its fetch ids.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_period
from marketframe.operators.feed import rejection_reason
from marketframe.operators.partitioning import lookup_join
from marketframe.operators.quotes import (
    enrich_quotes,
    filter_date_range,
    is_quote,
    parse_lines,
    select_symbols,
    parse_vendor_quotes,
)
from marketframe.sources.versioned_table import VersionedTable
from marketframe.streaming.job import StreamJob

LINE_KEY = ["fetch_id", "line_no"]


def stream_quote_ingest(
    feed: DataFrame,
    listings: DataFrame,
    output_path: str,
    start: date | str,
    end: date | str,
) -> StreamJob:
    """Append listed symbols' quotes in the period to ``quotes`` and malformed lines to ``quarantine``, exactly once."""
    start, end = parse_period(start, end)
    quotes = VersionedTable(feed.sparkSession, f"{output_path}/quotes", LINE_KEY)
    quarantine = VersionedTable(
        feed.sparkSession, f"{output_path}/quarantine", LINE_KEY
    )
    quote_columns = ["stock", "trade_date", "open_price", "adj_close", "price_change"]
    parsed_lines = (
        enrich_quotes(parse_lines(feed))
        .withColumn("reason", rejection_reason())
        .selectExpr(
            "fetch_id",
            "int(line_no) AS line_no",
            "symbol",
            *quote_columns,
            "reason",
            "field_count",
            "if(reason IS NULL, NULL, line) AS line",
        )
    )

    def apply_batch(lines: DataFrame) -> None:
        fetch_id_filter = _build_fetch_id_filter(lines)
        selected_quotes = select_symbols(
            filter_date_range(lines.filter(is_quote()), start, end), listings
        )
        malformed = lines.filter("reason IS NOT NULL")
        _append_new_lines(
            quotes, selected_quotes.select(*LINE_KEY, *quote_columns), fetch_id_filter
        )
        _append_new_lines(
            quarantine,
            malformed.select(*LINE_KEY, "symbol", "reason", "field_count", "line"),
            fetch_id_filter,
        )

    return StreamJob(parsed_lines, output_path, apply_batch, quotes.read)


def request_timeouts(
    requests: DataFrame, feed: DataFrame, output_path: str, timeout_seconds: int = 300
) -> StreamJob:
    """Maintain the ``request_status`` table with each request's count of quotes received within ``timeout_seconds``.

    Both streams are appended to ``events``, and the status of every request referenced in a batch is
    recomputed from that log, so the result does not depend on which stream is ahead.
    """
    events = VersionedTable(feed.sparkSession, f"{output_path}/events", ["fetch_id"])
    status = VersionedTable(
        feed.sparkSession, f"{output_path}/request_status", ["fetch_id"]
    )
    event_stream = requests.select("fetch_id", "symbol", "requested_at").unionByName(
        parse_vendor_quotes(feed).select(*LINE_KEY, "received_at"),
        allowMissingColumns=True,
    )

    def apply_batch(batch: DataFrame) -> None:
        logged_events = (
            events.append(batch).read().filter(_build_fetch_id_filter(batch))
        )
        request_events = logged_events.filter("requested_at IS NOT NULL").select(
            "fetch_id", "symbol", "requested_at"
        )
        quote_events = logged_events.filter("received_at IS NOT NULL").select(
            *LINE_KEY, "received_at"
        )
        affected_requests = request_events.join(
            batch.select("fetch_id").distinct(), "fetch_id"
        )
        status.upsert(
            _compute_request_status(affected_requests, quote_events, timeout_seconds)
        )

    return StreamJob(event_stream, output_path, apply_batch, status.read)


def _compute_request_status(
    requests: DataFrame, quotes: DataFrame, timeout_seconds: int
) -> DataFrame:
    delay_micros = F.expr("unix_micros(received_at) - unix_micros(requested_at)")
    on_time_stats = (
        lookup_join(quotes, requests, ["fetch_id"])
        .filter(delay_micros.between(0, timeout_seconds * 1_000_000))
        .groupBy("fetch_id")
        .agg(
            F.expr("count(DISTINCT line_no) AS timely_quotes"),
            F.expr("min(received_at) AS first_quote_at"),
        )
    )
    return requests.join(on_time_stats, "fetch_id", "left").selectExpr(
        "fetch_id",
        "symbol",
        "coalesce(timely_quotes, 0) AS timely_quotes",
        "first_quote_at",
        "timely_quotes IS NULL AS timed_out",
    )


def _build_fetch_id_filter(batch: DataFrame) -> Column:
    """Build a range filter covering the batch's fetch ids. Ids increase over time, so it prunes most files.

    Ids are bucketed by log2 of their distance from the maximum, so one old line cannot widen a range to all history.
    """
    age = batch.agg(F.expr("double(max(fetch_id))")).scalar() - F.col("fetch_id")
    id_ranges = (
        batch.withColumn("age", F.ceil(F.log2(age + 1)))
        .groupBy("age")
        .agg(F.min("fetch_id"), F.max("fetch_id"))
    )
    return F.expr(
        " OR ".join(
            f"fetch_id BETWEEN {low} AND {high}" for _, low, high in id_ranges.collect()
        )
        or "false"
    )


def _append_new_lines(
    table: VersionedTable, lines: DataFrame, fetch_id_filter: Column
) -> None:
    new_lines = lines.distinct()
    if table.exists():
        new_lines = new_lines.join(
            table.read().filter(fetch_id_filter), LINE_KEY, "left_anti"
        )
    table.append(new_lines)
