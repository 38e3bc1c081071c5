"""Streaming jobs for live bar updates: inserts, corrections and deletes.

The state store holds the latest update per symbol and date, and each micro-batch emits the bars it
changed. These are upserted into the ``bars`` table. Downstream tables are recomputed only for the
affected dates, and alerts only for the portfolios that hold an affected symbol.

There is no watermark, so the two jobs that count distinct updates keep every update id in state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import is_in_dates
from marketframe.functions.prices import is_tombstone
from marketframe.jobs.maintenance import refresh_ledger
from marketframe.operators.backtest import GAIN_TOTAL
from marketframe.operators.bars import filter_gainers
from marketframe.operators.calendar import collect_distinct_dates, join_calendar
from marketframe.operators.holdings import filter_portfolios_by_symbols
from marketframe.operators.portfolios import find_loss_days
from marketframe.operators.quotes import select_symbols
from marketframe.operators.updates import (
    BAR_KEY,
    is_valid_update,
    drop_tombstones,
    get_latest_updates,
)
from marketframe.sources.scratch import checkpoint
from marketframe.sources.versioned_table import VersionedTable
from marketframe.streaming.job import StreamJob

UPDATE_KEY = ["update_id"]

# Bars are looked up by date, so the table is sorted by date first.
DATE_FIRST_KEY = ["trade_date", "symbol"]


def current_bars(updates: DataFrame, output_path: str) -> StreamJob:
    """Maintain the ``bars`` table with each bar's latest update and its count of distinct ``versions``."""
    table = VersionedTable(updates.sparkSession, f"{output_path}/bars", DATE_FIRST_KEY)
    latest_value_exprs = (
        f"max_by({name}, update_id) AS {name}"
        for name in ("open_price", "adj_close", "volume", "sent_at")
    )
    latest_updates = (
        updates.filter(is_valid_update())
        .dropDuplicates(UPDATE_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("max(update_id) AS update_id"),
            *map(F.expr, latest_value_exprs),
            F.expr("count(*) AS versions"),
        )
    )
    return StreamJob(
        latest_updates, output_path, table.upsert, lambda: drop_tombstones(table.read())
    )


def daily_signals(
    updates: DataFrame, listings: DataFrame, output_path: str, daily_limit: float
) -> StreamJob:
    """Maintain the ``signals`` table with the greedy strategy's daily budget allocation across listed gainers."""
    signals = VersionedTable(
        updates.sparkSession, f"{output_path}/signals", ["signal_date", "symbol"]
    )

    def refresh(bars: DataFrame, changed_bars: DataFrame) -> None:
        affected_dates = collect_distinct_dates(changed_bars)
        gainers = filter_gainers(
            select_symbols(
                bars.filter(is_in_dates("trade_date", affected_dates)), listings
            )
        )
        totals = gainers.groupBy("trade_date").agg(F.expr(GAIN_TOTAL))
        allocations = join_calendar(gainers, totals, "gain_total").select(
            F.expr("trade_date AS signal_date"),
            "symbol",
            (F.expr("change / gain_total") * daily_limit).alias("amount"),
        )
        signals.replace_where(is_in_dates("signal_date", affected_dates), allocations)

    return _build_bar_update_job(updates, output_path, refresh, signals.read)


def stream_backtest_ledger(
    updates: DataFrame, output_path: str, daily_limit: float
) -> StreamJob:
    """Maintain the ``ledger`` table with the next-day backtest result for each date.

    Running totals are computed on read, so correcting an old bar rewrites two rows rather than all later ones.
    """
    ledger = VersionedTable(
        updates.sparkSession, f"{output_path}/ledger", ["trade_date"]
    )

    def refresh(bars: DataFrame, changed_bars: DataFrame) -> None:
        refresh_ledger(
            ledger, bars.where, collect_distinct_dates(changed_bars), daily_limit
        )

    def read_with_running_totals() -> DataFrame:
        return (
            ledger.read()
            .filter("signal_date IS NOT NULL")
            .selectExpr(
                "trade_date",
                "invested",
                "gross_value",
                "sum(invested) OVER (ORDER BY trade_date) AS total_invested",
                "sum(gross_value) OVER (ORDER BY trade_date) AS total_gross_value",
            )
        )

    return _build_bar_update_job(
        updates, output_path, refresh, read_with_running_totals
    )


def portfolio_loss_alerts(
    updates: DataFrame, portfolios: DataFrame, output_path: str, threshold: float = 0.98
) -> StreamJob:
    """Maintain the ``alerts`` table with portfolios and dates whose mean factor is currently below ``threshold``."""
    alerts = VersionedTable(
        updates.sparkSession, f"{output_path}/alerts", ["trade_date", "portfolio_id"]
    )

    def refresh(bars: DataFrame, changed_bars: DataFrame) -> None:
        date_filter = is_in_dates("trade_date", collect_distinct_dates(changed_bars))
        affected_portfolios = checkpoint(
            filter_portfolios_by_symbols(portfolios, changed_bars)
        )
        stale_alerts = (
            alerts.read()
            .filter(date_filter)
            .join(affected_portfolios, "portfolio_id", "left_semi")
            if alerts.exists()
            else None
        )
        alerts.upsert(
            find_loss_days(affected_portfolios, bars.filter(date_filter), threshold),
            stale_alerts,
        )

    return _build_bar_update_job(updates, output_path, refresh, alerts.read)


def update_lateness(
    updates: DataFrame, output_path: str, late_seconds: int = 600
) -> StreamJob:
    """Maintain the ``hours`` table with delivery, validity and lateness metrics per hourly ``sent_at`` window."""
    table = VersionedTable(
        updates.sparkSession, f"{output_path}/hours", ["window_start"]
    )
    distinct_updates = updates.dropDuplicates(UPDATE_KEY).select(
        "sent_at",
        is_tombstone().alias("withdrawal"),
        (~is_valid_update()).alias("faulty"),
        F.expr("unix_micros(received_at) - unix_micros(sent_at) AS delay"),
    )
    hourly_metrics = (
        distinct_updates.unionByName(
            updates.selectExpr("sent_at", "true AS delivery"), allowMissingColumns=True
        )
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(
            F.expr("count(delivery) AS deliveries"),
            F.expr("count(delay) AS updates"),
            F.expr("count_if(withdrawal) AS withdrawals"),
            F.expr("count_if(faulty) AS faulty"),
            F.expr(f"count_if(delay > {late_seconds * 1_000_000}) AS late_updates"),
            F.expr("max(delay) AS max_delay_micros"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return StreamJob(hourly_metrics, output_path, table.upsert, table.read)


def _build_bar_update_job(
    updates: DataFrame,
    output_path: str,
    refresh: Callable[[DataFrame, DataFrame], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that upserts each batch into ``bars``, then calls ``refresh`` with the current and changed bars."""
    table = VersionedTable(updates.sparkSession, f"{output_path}/bars", DATE_FIRST_KEY)

    def apply_batch(latest_updates: DataFrame) -> None:
        refresh(drop_tombstones(table.upsert(latest_updates).read()), latest_updates)

    return StreamJob(get_latest_updates(updates), output_path, apply_batch, read_result)
