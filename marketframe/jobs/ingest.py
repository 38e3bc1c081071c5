"""Validate vendor responses and ingest them into the quote file store."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_period
from marketframe.operators.feed import get_latest_responses, get_latest_fetch_ids
from marketframe.operators.partitioning import lookup_join
from marketframe.operators.quotes import (
    enrich_quotes,
    get_file_date_ranges,
    is_quote,
    parse_lines,
    select_symbols,
    parse_stored_quotes,
    is_strictly_between,
)
from marketframe.sources.filesystem import make_folder, require_paths
from marketframe.sources.quote_files import (
    land_responses,
    read_quotes,
    read_raw_quotes,
    find_unreadable_responses,
    write_quotes,
)
from marketframe.sources.scratch import materialize, new_scratch_path
from marketframe.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

# Spark's error class for a file read that still fails after all retries.
READ_FAILURE = "FAILED_READ_FILE"


def ingest_responses(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    start: date | str,
    end: date | str,
    symbols: DataFrame | Collection[str] | None = None,
) -> DataFrame:
    """Validate landed ``SYMBOL.csv`` responses and store the quotes dated strictly between ``start`` and ``end``.

    The job is idempotent: each symbol's file is fully overwritten and other files are untouched, so reruns
    are byte-identical. Unreadable responses are reported without blocking the others. A response with no
    quotes, such as an error page, produces a header-only file. A storage read or write failure leaves the
    symbol's existing file unchanged and is reported with null counts.

    Returns the ingest report, one row per symbol: ``stock``, ``file_name``, ``quotes_written``,
    ``quotes_out_of_period``, ``lines_malformed`` and whether the response was ``readable``.
    """
    start, end = parse_period(start, end)
    require_paths(landing_path=landing_path, store_path=store_path)
    return _ingest(spark, landing_path, store_path, start, end, symbols)


def ingest_feed(
    feed: DataFrame,
    listings: DataFrame,
    store_path: str,
    start: date | str,
    end: date | str,
) -> DataFrame:
    """Land each listed symbol's latest response from the feed, then ingest the files as in ``ingest_responses``."""
    start, end = parse_period(start, end)
    require_paths(store_path=store_path)
    landing_path = new_scratch_path(feed.sparkSession, "landing")
    failed = land_responses(get_latest_responses(feed, listings), landing_path)
    return _ingest(
        feed.sparkSession,
        landing_path,
        store_path,
        start,
        end,
        lost=failed if failed.count() else None,
    )


def ingest_once(
    feed: DataFrame,
    listings: DataFrame,
    store_path: str,
    output_path: str,
    start: date | str,
    end: date | str,
) -> DataFrame:
    """Run ``ingest_feed`` unless the latest report under ``output_path`` shows the same input was fully ingested."""
    start, end = parse_period(start, end)
    require_paths(store_path=store_path, output_path=output_path)
    fingerprint = _ingest_fingerprint(feed, listings, store_path, start, end)
    return _ingest_once(
        feed, listings, store_path, output_path, start, end, fingerprint
    )


def refresh_quote_store(
    feed: DataFrame,
    listings: DataFrame,
    store_path: str,
    output_path: str,
    start: date | str,
    end: date | str,
) -> DataFrame:
    """Ingest into an existing store and return each file's statistics and outcome (created, replaced or kept).

    Safe to rerun with the same paths: a new refresh starts whenever the feed or the listings have changed.
    A snapshot of the store's file statistics is saved under ``output_path`` first, so that a restarted run
    reports the same result as an uninterrupted one.
    """
    start, end = parse_period(start, end)
    require_paths(store_path=store_path, output_path=output_path)
    spark = feed.sparkSession
    make_folder(spark, store_path)
    snapshot = VersionedTable(spark, f"{output_path}/files_before")
    if (
        fingerprint := _ingest_fingerprint(feed, listings, store_path, start, end)
    ) != snapshot.label():
        snapshot.replace(
            get_file_date_ranges(read_quotes(spark, store_path)), fingerprint
        )
    report = _ingest_once(
        feed, listings, store_path, output_path, start, end, fingerprint
    )
    return (
        get_file_date_ranges(read_quotes(spark, store_path))
        .join(
            snapshot.read().selectExpr(
                "file_name", "dated_lines AS dated_lines_before"
            ),
            "file_name",
            "left",
        )
        .join(report.select("file_name", "quotes_written"), "file_name", "left")
        .selectExpr(
            "file_name",
            """CASE WHEN quotes_written IS NULL THEN 'kept'
                    WHEN dated_lines_before IS NULL THEN 'created'
                    ELSE 'replaced' END AS outcome""",
            "dated_lines_before",
            "dated_lines",
            "first_date",
            "last_date",
        )
    )


def replay_refreshes(
    feed: DataFrame,
    listings: DataFrame,
    store_path: str,
    output_path: str,
    start: date | str,
    end: date | str,
    cutoffs: Sequence[datetime | None],
) -> DataFrame:
    """Simulate scheduled store refreshes, one per cutoff, using the lines received before it (all lines for None).

    Returns, per ``run_no`` and ``symbol``, the ``fetch_id`` used, the file's ``quotes`` and ``last_date``, and the
    number of quotes the run ``added`` and ``removed``. A revised quote counts as both.
    """
    require_paths(store_path=store_path)
    make_folder(feed.sparkSession, store_path)

    def snapshot_store() -> DataFrame:
        quotes = parse_stored_quotes(read_quotes(feed.sparkSession, store_path))
        return materialize(
            quotes.selectExpr("stock AS symbol", "quote_line", "trade_date")
        )

    run_summaries, after = [], snapshot_store()
    for run_no, cutoff in enumerate(cutoffs, start=1):
        received = feed.filter(F.col("received_at") < cutoff) if cutoff else feed
        ingest_once(received, listings, store_path, output_path, start, end)
        before, after = after, snapshot_store()
        changes = get_latest_fetch_ids(received, listings).join(
            _summarize_file_changes(before, after), "symbol", "left"
        )
        run_summaries.append(
            changes.select(F.lit(run_no).alias("run_no"), "*").fillna(0)
        )
    return reduce(DataFrame.union, run_summaries)


def _summarize_file_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    signed_lines = after.withColumn("sign", F.lit(1)).union(
        before.selectExpr("symbol", "quote_line", "NULL", "-1")
    )
    line_deltas = signed_lines.groupBy("symbol", "quote_line").agg(
        F.expr("count(trade_date) AS copies"),
        F.expr("max(trade_date) AS day"),
        F.expr("sum(sign) AS change"),
    )
    return line_deltas.groupBy("symbol").agg(
        F.expr("sum(copies) AS quotes"),
        F.expr("max(day) AS last_date"),
        F.expr("sum(greatest(change, 0)) AS added"),
        F.expr("sum(greatest(-change, 0)) AS removed"),
    )


def _ingest_fingerprint(
    feed: DataFrame, listings: DataFrame, store_path: str, start: date, end: date
) -> str:
    """Fingerprint all inputs that determine the output files. Feed lines are immutable, so only keys are hashed."""
    line_hashes = feed.selectExpr("xxhash64(symbol, fetch_id, line_no) AS hash")
    hashes = line_hashes.union(listings.selectExpr("xxhash64(symbol)"))
    row_count, checksum = hashes.selectExpr(
        "count(*)", "sum(cast(hash AS DECIMAL(28, 0)))"
    ).first()
    return f"{row_count} rows with checksum {checksum}, from {start} to {end}, into {store_path}"


def _ingest_once(
    feed: DataFrame,
    listings: DataFrame,
    store_path: str,
    output_path: str,
    start: date,
    end: date,
    label: str,
) -> DataFrame:
    report_table = VersionedTable(feed.sparkSession, f"{output_path}/ingest_report")
    if report_table.label() == label:
        log.info("this input has been ingested before, see %s", report_table.path)
        return report_table.read()
    if report_table.label():
        # Invalidate the previous report first: the store may no longer match it, even if this run is interrupted.
        report_table.replace(report_table.read().limit(0))
    report = ingest_feed(feed, listings, store_path, start, end)
    return report_table.replace(
        report, None if report.filter("quotes_written IS NULL").count() else label
    ).read()


def _ingest(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    start: date,
    end: date,
    symbols: DataFrame | Collection[str] | None = None,
    lost: DataFrame | None = None,
) -> DataFrame:
    """Write the landed responses to the store. Symbols in ``lost`` are skipped and reported as unreadable."""

    def filter_symbols(df: DataFrame) -> DataFrame:
        return df if symbols is None else select_symbols(df, symbols)

    def store_responses(failed: DataFrame | None, skip_unreadable: bool) -> DataFrame:
        raw_lines = filter_symbols(
            read_raw_quotes(spark, landing_path, skip_unreadable=skip_unreadable)
        )
        if failed is None:
            return _store_quotes(raw_lines, store_path, start, end)
        write_results = _store_quotes(
            lookup_join(raw_lines, failed, ["symbol"], "left_anti"),
            store_path,
            start,
            end,
        )
        failed_results = (
            filter_symbols(failed)
            .distinct()
            .selectExpr("symbol AS stock", "false AS readable")
        )
        return write_results.unionByName(failed_results, allowMissingColumns=True)

    try:
        report = store_responses(lost, skip_unreadable=False)
    except Py4JJavaError as error:
        if (
            READ_FAILURE not in str(error)
            or (unreadable := find_unreadable_responses(spark, landing_path)).isEmpty()
        ):
            raise
        report = store_responses(
            unreadable if lost is None else unreadable.union(lost), skip_unreadable=True
        )
    _log_summary(report)
    return report.drop("failure")


def _store_quotes(
    raw_lines: DataFrame, store_path: str, start: date, end: date
) -> DataFrame:
    """Write the quote files in one pass. Rejected lines are passed through without their text for per-symbol counts."""
    in_period = is_strictly_between(start, end)
    counters = {
        "quotes_out_of_period": is_quote() & ~in_period,
        "lines_malformed": ~is_quote() & ~F.col("is_header"),
    }
    quotes = enrich_quotes(
        parse_lines(raw_lines), keep=is_quote() & in_period
    ).withColumns(counters)
    file_stats = write_quotes(quotes, store_path, list(counters))
    return file_stats.selectExpr(
        "*", "quotes_written + quotes_out_of_period > 0 AS readable"
    )


def _log_summary(report: DataFrame) -> None:
    sum_exprs = (
        f"coalesce(sum({name}), 0)"
        for name in ("quotes_written", "quotes_out_of_period", "lines_malformed")
    )
    warning_messages = {
        "NOT readable": "%d responses hold no readable quote, among them that for %r; see the ingest's report",
        "failure IS NOT NULL": "%d files could not be written, among them that for %r; see the ingest's report",
        "stock RLIKE '[,\\r\\n]'": "%d symbols are stored percent-encoded to keep them in one field, among them %r",
    }
    check_exprs = (
        f"struct(count_if({condition}), min(if({condition}, stock, NULL)))"
        for condition in warning_messages
    )
    summary = report.selectExpr(
        f"array({', '.join(check_exprs)})",
        "min(failure)",
        "count(quotes_written)",
        *sum_exprs,
    )
    check_results, failure, *totals = summary.first()
    log.info(
        "wrote %d files with %d quotes; dropped %d quotes outside the period and %d malformed lines",
        *totals,
    )
    for message, (count, example) in zip(warning_messages.values(), check_results):
        if count:
            log.warning(message, count, example)
    if failure:
        log.warning("the storage said: %s", failure)
