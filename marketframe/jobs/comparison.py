"""Main job: backtest, benchmark and report on every scenario using a directory of quote files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from marketframe.functions.draws import DEFAULT_SEED
from marketframe.functions.prices import all_finite, all_positive
from marketframe.jobs.ingest import ingest_once
from marketframe.jobs.loading import read_bars
from marketframe.operators.backtest import momentum_backtest
from marketframe.operators.benchmark import bootstrap_benchmark, compare_strategies
from marketframe.operators.report import report_lines
from marketframe.sources.filesystem import exists, require_paths
from marketframe.sources.report_files import read_report, write_report
from marketframe.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


def filter_valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the valid scenarios. Invalid ones are logged and skipped without failing the job."""
    is_valid = all_positive("trading_window") & all_finite("daily_limit")
    for rejected in scenarios.filter(~is_valid).toLocalIterator():
        log.warning(
            "scenario %r is rejected: it needs a window of at least 1 and a finite limit, but has %s and %s",
            rejected.scenario_id,
            rejected.trading_window,
            rejected.daily_limit,
        )
    return scenarios.filter(is_valid)


def run_backtest(scenarios: DataFrame, input_path: str, *, trade_on: str) -> DataFrame:
    """Run the greedy momentum backtest for all scenarios on the quote files in ``input_path``."""
    bars = read_bars(scenarios.sparkSession, input_path)
    return momentum_backtest(bars, filter_valid_scenarios(scenarios), trade_on=trade_on)


def run_benchmark(
    scenarios: DataFrame, input_path: str, *, trade_on: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the bootstrap benchmark for all scenarios on the quote files in ``input_path``."""
    bars = read_bars(scenarios.sparkSession, input_path)
    return bootstrap_benchmark(
        bars, filter_valid_scenarios(scenarios), trade_on=trade_on, seed=seed
    )


def run_comparison(
    scenarios: DataFrame,
    input_path: str,
    output_path: str,
    *,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare both strategies for all scenarios at once and write the ``comparison`` table under ``output_path``."""
    require_paths(input_path=input_path, output_path=output_path)
    table = VersionedTable(scenarios.sparkSession, f"{output_path}/comparison")
    return table.replace(
        _compare(filter_valid_scenarios(scenarios), input_path, trade_on, seed)
    ).read()


def run_reports(
    scenarios: DataFrame,
    input_path: str,
    output_path: str,
    *,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a text report for each scenario missing one under ``output_path`` and return the lines of all reports."""
    require_paths(input_path=input_path, output_path=output_path)
    spark = scenarios.sparkSession
    pending_scenarios = filter_valid_scenarios(scenarios)
    if exists(spark, output_path):
        existing_reports = read_report(spark, output_path)
        pending_scenarios = pending_scenarios.join(
            existing_reports, "scenario_id", "left_anti"
        )
        if pending_scenarios.isEmpty():
            log.info("every scenario already has its report in %s", output_path)
            return existing_reports
    write_report(
        report_lines(_compare(pending_scenarios, input_path, trade_on, seed)),
        output_path,
    )
    return read_report(spark, output_path)


def run_feed_to_comparison(
    feed: DataFrame,
    listings: DataFrame,
    scenarios: DataFrame,
    store_path: str,
    output_path: str,
    start: date | str,
    end: date | str,
    *,
    trade_on: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ingest the feed into ``store_path``, compare the strategies on these files and write the reports.

    A restart skips ingestion if it has already completed. If the feed or the listings have
    changed since then, the quote files, comparison and reports are all refreshed.
    """
    ingest_once(feed, listings, store_path, output_path, start, end)
    comparison = run_comparison(
        scenarios, store_path, output_path, trade_on=trade_on, seed=seed
    )
    write_report(report_lines(comparison), output_path, replace=True)
    return comparison


def _compare(
    scenarios: DataFrame, input_path: str, trade_on: str, seed: int
) -> DataFrame:
    return compare_strategies(
        read_bars(scenarios.sparkSession, input_path),
        scenarios,
        trade_on=trade_on,
        seed=seed,
    )
