"""Incremental table maintenance. Merges are idempotent and rewrite only the months or dates that changed."""

from __future__ import annotations

from collections.abc import Callable, Set
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from marketframe.functions.dates import is_in_dates
from marketframe.operators import updates as rules
from marketframe.operators.backtest import compute_next_day_ledger
from marketframe.operators.calendar import collect_distinct_dates
from marketframe.sources.filesystem import require_paths
from marketframe.sources.monthly_table import MonthlyTable, collect_distinct_months
from marketframe.sources.scratch import materialize
from marketframe.sources.versioned_table import VersionedTable


def merge_quote_history(
    stored_lines: DataFrame, feed: DataFrame, listings: DataFrame, output_path: str
) -> DataFrame:
    """Merge all feed responses into the ``quote_history`` table, initializing it from the stored files if needed.

    Unlike a file refresh, this preserves dates that are missing from a failed or truncated download.
    """
    require_paths(output_path=output_path)
    history = MonthlyTable(feed.sparkSession, f"{output_path}/quote_history")
    if not history.exists():
        history.replace(rules.build_initial_history(stored_lines))
    _merge_bars(
        history, rules.get_latest_feed_bars(feed, listings), rules.history_changes
    )
    return rules.classify_history_changes(history.read())


def upsert_daily_bars(
    bars: DataFrame, updates: DataFrame, output_path: str
) -> DataFrame:
    """Apply inserts, corrections and deletes to the ``bars`` table, initializing it from the input bars if needed.

    Updates that are neither valid bars nor deletes are written to the ``ignored_updates`` table.
    """
    require_paths(output_path=output_path)
    spark = updates.sparkSession
    table = MonthlyTable(spark, f"{output_path}/bars")
    if not table.exists():
        table.replace(rules.build_initial_bars(bars))
    invalid_updates = updates.filter(~rules.is_valid_update()).dropDuplicates(
        ["update_id"]
    )
    VersionedTable(spark, f"{output_path}/ignored_updates", ["update_id"]).upsert(
        invalid_updates
    )
    _merge_bars(table, rules.get_latest_updates(updates, "volume"), rules.bar_changes)
    return rules.drop_tombstones(table.read())


def update_backtest_ledger(
    bars: DataFrame, updates: DataFrame, output_path: str, daily_limit: float
) -> DataFrame:
    """Update the ``ledger`` table to reflect all ``updates`` so far, initializing it from ``bars`` if needed.

    Returns the ledger with ``gross_before``, each date's gross value before any update.
    """
    require_paths(output_path=output_path)
    ledger = VersionedTable(bars.sparkSession, f"{output_path}/ledger", ["trade_date"])
    if not ledger.exists():
        ledger.replace(compute_next_day_ledger(rules.apply_updates(bars), daily_limit))

    def load_bars(predicate: Column) -> DataFrame:
        return rules.apply_updates(bars.filter(predicate), updates.filter(predicate))

    refresh_ledger(
        ledger,
        load_bars,
        collect_distinct_dates(updates.filter(rules.is_valid_update())),
        daily_limit,
    )
    baseline = (
        ledger.read_original()
        .filter("signal_date IS NOT NULL")
        .selectExpr("trade_date", "gross_value AS gross_before")
    )
    return (
        ledger.read()
        .filter("signal_date IS NOT NULL")
        .drop("signal_date")
        .join(baseline, "trade_date", "left")
    )


def refresh_ledger(
    ledger: VersionedTable,
    load_bars: Callable[[Column], DataFrame],
    changed_dates: Set[date],
    daily_limit: float,
) -> None:
    """Recompute the ``compute_next_day_ledger`` rows that depend on the bars of ``changed_dates``.

    Each row depends on the bars of its own date and the previous date, so only the changed dates and
    their nearest unchanged neighbours are read. Only the changed dates and their successors are rewritten,
    and a changed date with no remaining bars is deleted. ``load_bars`` returns the current bars that
    match a date predicate.
    """
    existing_dates = collect_distinct_dates(ledger.read()) if ledger.exists() else set()
    date_pairs = list(pairwise(sorted(existing_dates | changed_dates)))
    affected_dates = changed_dates | {
        later for earlier, later in date_pairs if earlier in changed_dates
    }
    required_dates = affected_dates | {
        earlier for earlier, later in date_pairs if later in changed_dates
    }

    required_bars = load_bars(is_in_dates("trade_date", required_dates))
    is_affected = is_in_dates("trade_date", affected_dates)
    ledger.replace_where(
        is_affected,
        compute_next_day_ledger(required_bars, daily_limit).filter(is_affected),
    )


def _merge_bars(
    table: MonthlyTable,
    incoming: DataFrame,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Diff ``incoming`` bars against their month partitions using ``compute_changes`` and merge the result."""
    incoming = materialize(incoming)
    table.merge(
        materialize(
            compute_changes(table.read(collect_distinct_months(incoming)), incoming)
        ),
        rules.BAR_KEY,
    )
