"""Command-line interface. Each command is a function whose parameters after the session become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketframe.functions.dates import parse_date, parse_period
from marketframe.functions.draws import DEFAULT_SEED
from marketframe.jobs import comparison, loading, maintenance, publishing
from marketframe.jobs.ingest import ingest_responses, refresh_quote_store
from marketframe.operators.calendar import TRADE_DIRECTIONS
from marketframe.plans import catalog
from marketframe.plans.defaults import DAILY_LIMIT
from marketframe.session import build_session
from marketframe.sources.tables import read_scenarios, read_table
from marketframe.sources.versioned_table import VersionedTable
from marketframe.streaming import bars as bar_streams
from marketframe.streaming import feed as feed_streams
from marketframe.streaming.job import StreamJob, read_stream

PREVIEW_ROWS = 24

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000

OPTIONS = {
    "data": {"help": "folder of the input tables, each at <name>.parquet"},
    "landing": {"help": "folder of vendor responses named SYMBOL.csv"},
    "store": {"help": "folder of the stored quote files"},
    "output": {"help": "folder for the tables and reports that the command writes"},
    "folder": {
        "help": "folder of the plain monthly Parquet files that other tools read"
    },
    "edition": {"type": int, "help": "the number to note for this edition"},
    "scenarios": {
        "help": "CSV, JSON or Parquet file with scenario_id, daily_limit and trading_window"
    },
    "start": {
        "type": parse_date,
        "help": "keep quotes after this date, written yyyy-MM-dd",
    },
    "end": {
        "type": parse_date,
        "help": "keep quotes before this date, written yyyy-MM-dd",
    },
    "symbols": {"nargs": "+", "help": "ingest only these symbols"},
    "trade_on": {
        "choices": list(TRADE_DIRECTIONS),
        "help": "trade after the signal, or before it, which looks ahead",
    },
    "seed": {"type": int, "help": "seed of the benchmark's draws"},
    "daily_limit": {"type": float, "help": "money to invest per day"},
    "strict": {"action": "store_true", "help": "fail on an invalid line"},
    "every": {
        "help": "keep running at an interval such as '30 seconds'; by default stop once caught up"
    },
    "keep": {
        "choices": ["bars", "signals", "ledger", "alerts", "lateness"],
        "help": "the table to keep current",
    },
    "name": {
        "choices": list(catalog.get_all_queries()),
        "metavar": "NAME",
        "help": "a query that 'list' shows",
    },
}


def ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    start: date,
    end: date,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Validate landed vendor responses, write them to the store and save the report under its _ingest_report."""
    report = ingest_responses(spark, landing, store, start, end, symbols)
    return VersionedTable(spark, f"{store}/_ingest_report").replace(report).read()


def refresh(
    spark: SparkSession, data: str, store: str, output: str, start: date, end: date
) -> DataFrame:
    """Overwrite each listed symbol's quote file using its latest response in the feed."""
    feed, listings = _read_tables(spark, data, "feed_lines", "listings")
    return refresh_quote_store(feed, listings, store, output, start, end)


def load(
    spark: SparkSession, store: str, output: str, strict: bool = False
) -> DataFrame:
    """Load the stored quote files into a typed bar table."""
    return loading.load_stored_bars(spark, store, output, strict=strict)


def compare(
    spark: SparkSession,
    store: str,
    output: str,
    scenarios: str,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest and benchmark every scenario on the stored quote files, and write the comparison."""
    return comparison.run_comparison(
        read_scenarios(spark, scenarios), store, output, trade_on=trade_on, seed=seed
    )


def report(
    spark: SparkSession,
    store: str,
    output: str,
    scenarios: str,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a text report for each scenario that does not have one yet."""
    return comparison.run_reports(
        read_scenarios(spark, scenarios), store, output, trade_on=trade_on, seed=seed
    )


def run_all(
    spark: SparkSession,
    data: str,
    store: str,
    output: str,
    start: date,
    end: date,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full pipeline: ingest the feed, compare the strategies and write the reports."""
    inputs = _read_tables(spark, data, "feed_lines", "listings", "scenarios")
    return comparison.run_feed_to_comparison(
        *inputs, store, output, start, end, trade_on=trade_on, seed=seed
    )


def merge_history(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Merge all responses in the feed into the quote history."""
    return maintenance.merge_quote_history(
        *_read_tables(spark, data, "stored_lines", "feed_lines", "listings"), output
    )


def upsert_bars(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Apply inserts, updates and deletes to the bar table."""
    return maintenance.upsert_daily_bars(
        *_read_tables(spark, data, "daily_bars", "bar_updates"), output
    )


def publish(
    spark: SparkSession, data: str, output: str, folder: str, edition: int
) -> DataFrame:
    """Update the bar table and publish it as plain monthly Parquet files."""
    return publishing.publish_bars(upsert_bars(spark, data, output), folder, edition)


def update_ledger(
    spark: SparkSession, data: str, output: str, daily_limit: float = DAILY_LIMIT
) -> DataFrame:
    """Recompute the backtest ledger for the dates affected by bar updates."""
    return maintenance.update_backtest_ledger(
        *_read_tables(spark, data, "daily_bars", "bar_updates"), output, daily_limit
    )


def stream_quotes(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    end: date,
    every: str | None = None,
) -> None:
    """Follow the folder feed_lines.parquet and append each valid quote once."""
    feed = _read_table_stream(spark, data, "feed_lines")
    listings = read_table(spark, data, "listings")
    _run_streaming_job(
        feed_streams.stream_quote_ingest(feed, listings, output, start, end), every
    )


def stream_timeouts(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> None:
    """Follow the folders fetch_log.parquet and feed_lines.parquet and flag requests without a timely quote."""
    requests = _read_table_stream(spark, data, "fetch_log")
    feed = _read_table_stream(spark, data, "feed_lines")
    _run_streaming_job(feed_streams.request_timeouts(requests, feed, output), every)


def stream_updates(
    spark: SparkSession,
    data: str,
    output: str,
    keep: str,
    daily_limit: float = DAILY_LIMIT,
    every: str | None = None,
) -> None:
    """Follow the folder bar_updates.parquet and keep one derived table current."""
    updates = _read_table_stream(spark, data, "bar_updates")
    job_factories = {
        "bars": lambda: bar_streams.current_bars(updates, output),
        "signals": lambda: bar_streams.daily_signals(
            updates, read_table(spark, data, "listings"), output, daily_limit
        ),
        "ledger": lambda: bar_streams.stream_backtest_ledger(
            updates, output, daily_limit
        ),
        "alerts": lambda: bar_streams.portfolio_loss_alerts(
            updates, read_table(spark, data, "portfolios"), output
        ),
        "lateness": lambda: bar_streams.update_lateness(updates, output),
    }
    _run_streaming_job(job_factories[keep](), every)


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query and write its full result to the output directory, if one is given."""
    result = catalog.get_all_queries()[name](spark, data)
    return (
        VersionedTable(spark, f"{output}/{name}").replace(result).read()
        if output
        else result
    )


COMMANDS = (
    ingest,
    refresh,
    load,
    compare,
    report,
    run_all,
    merge_history,
    upsert_bars,
    publish,
    update_ledger,
    stream_quotes,
    stream_timeouts,
    stream_updates,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per ``COMMANDS`` entry, plus ``list``. Options with no default are required."""
    parser = argparse.ArgumentParser(
        prog="marketframe", description="Spark jobs for daily stock quotes."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            sub.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, run the command and show the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    local_cores = options.pop("local")
    if command is None:
        _print_queries()
        return
    if "start" in options:
        try:
            parse_period(options["start"], options["end"])
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = command(build_session(local_cores), **options)
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=100)


def _print_queries() -> None:
    for category in catalog.QUERY_CATEGORIES:
        print(f"{category}:")
        for name, query_fn in catalog.get_category_queries(category).items():
            print(f"  {name:30}{query_fn.__doc__.replace('``', '')}")


def _read_tables(spark: SparkSession, data: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data, name) for name in names]


def _read_table_stream(spark: SparkSession, data: str, table: str) -> DataFrame:
    return read_stream(spark, f"{data}/{table}.parquet", table, FILES_PER_BATCH)


def _run_streaming_job(job: StreamJob, every: str | None) -> None:
    job.start(every).awaitTermination()
