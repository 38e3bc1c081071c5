"""Trading calendar built from the distinct dates in the data and shared by all symbols.

A table with one row per date is bounded regardless of data volume: a century has under 37,000 days
and the full range of Spark's date type has under 3.7 million. Such tables, but no larger ones, can
therefore be sorted in an unpartitioned window and broadcast without a size check.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWEST_FIRST = "(ORDER BY trade_date DESC)"


class TradeDirection(NamedTuple):
    """The calendar column holding a signal's trade date, and its offset in trading days (positive is earlier)."""

    neighbour: str
    step: int


TRADE_DIRECTIONS = {
    "previous": TradeDirection("previous_date", 1),
    "next": TradeDirection("next_date", -1),
}


def direction(trade_on: str) -> TradeDirection:
    """Resolve ``trade_on``: ``'next'`` trades after the signal, ``'previous'`` before it (look-ahead bias)."""
    if trade_on not in TRADE_DIRECTIONS:
        raise ValueError(f"trade_on must be 'previous' or 'next', got {trade_on!r}")
    return TRADE_DIRECTIONS[trade_on]


def rank_trading_dates(dates: DataFrame) -> DataFrame:
    """Add ``recency``, a zero-based rank from latest to earliest, to a table with one row per date."""
    return dates.selectExpr("*", f"row_number() OVER {NEWEST_FIRST} - 1 AS recency")


def get_latest_trading_dates(bars: DataFrame, num_dates: int) -> DataFrame:
    """Return the latest ``num_dates`` distinct dates, or all dates if there are fewer."""
    _validate_window_length(num_dates)
    return (
        bars.select("trade_date")
        .distinct()
        .orderBy(F.desc("trade_date"))
        .limit(num_dates)
    )


def build_trading_calendar(
    bars: DataFrame, *agg_exprs: str, window: int | Column | None = None
) -> DataFrame:
    """Aggregate bars to one row per date in a single pass, optionally keeping only the latest ``window`` dates.

    Columns: ``trade_date``, ``bar_count``, the aggregates in ``agg_exprs``, ``recency``,
    ``previous_date`` and ``next_date``. Adjacent dates are null at the window boundaries.
    """
    calendar = rank_trading_dates(
        bars.groupBy("trade_date").agg(
            F.expr("count(*) AS bar_count"), *map(F.expr, agg_exprs)
        )
    )
    if isinstance(window, int):
        _validate_window_length(window)
    if window is not None:
        calendar = calendar.filter(F.col("recency") < window)
    return calendar.selectExpr(
        "*",
        f"lead(trade_date) OVER {NEWEST_FIRST} AS previous_date",
        f"lag(trade_date) OVER {NEWEST_FIRST} AS next_date",
    )


def join_calendar(df: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Broadcast join ``columns`` from a one-row-per-date table to avoid shuffling ``df``. Drops unmatched rows."""
    return df.join(
        F.broadcast(calendar.selectExpr("trade_date", *columns)), "trade_date"
    )


def restrict_to_window(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep bars whose date appears in ``calendar``, a table with one row per date."""
    return bars.join(
        F.broadcast(calendar.select("trade_date")), "trade_date", "left_semi"
    )


def filter_recent_bars(bars: DataFrame, window: int) -> DataFrame:
    """Keep bars from the latest ``window`` dates, using a literal cutoff to allow predicate pushdown."""
    cutoff_epoch_day = (
        get_latest_trading_dates(bars, window)
        .agg(F.expr("unix_date(min(trade_date))"))
        .first()[0]
    )
    return bars.filter(
        F.col("trade_date") >= F.date_from_unix_date(F.lit(cutoff_epoch_day))
    )


def map_signal_to_trade_dates(calendar: DataFrame, *, trade_on: str) -> DataFrame:
    """Map each ``signal_date`` to its ``trade_date``, dropping the boundary date that has no date to trade on."""
    date_pairs = calendar.selectExpr(
        "trade_date AS signal_date", f"{direction(trade_on).neighbour} AS trade_date"
    )
    return date_pairs.filter("trade_date IS NOT NULL")


def collect_distinct_dates(df: DataFrame) -> set[date]:
    """Collect the distinct dates in ``df`` to the driver for use in file-skipping filters."""
    return {row.trade_date for row in df.select("trade_date").distinct().collect()}


def max_window_length(scenarios: DataFrame) -> Column:
    """Return the longest scenario window as a scalar subquery, used to drop older bars before a shuffle."""
    return scenarios.agg(F.max("trading_window")).scalar()


def join_scenario_windows(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Join each scenario to the rows inside its window, where ``recency < trading_window``.

    Recencies are bucketed by bit length and each scenario is exploded into the buckets its window
    overlaps (at most 31), which turns the range join into an equi-join.
    """

    def bit_length_expr(expr: str) -> str:
        return f"length(bin({expr}))"

    bucketed_scenarios = scenarios.filter("trading_window > 0").selectExpr(
        "*", f"explode(sequence(1, {bit_length_expr('trading_window - 1')})) AS _tier"
    )
    bucketed_rows = df.selectExpr("*", f"{bit_length_expr('recency')} AS _tier")
    return (
        bucketed_scenarios.join(bucketed_rows, "_tier")
        .filter("recency < trading_window")
        .drop("_tier")
    )


def scenario_windows(calendar: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return the calendar for each scenario's window, with adjacent dates set to null at the window boundaries."""
    return join_scenario_windows(calendar, scenarios).selectExpr(
        "scenario_id",
        "trade_date",
        "recency",
        "if(recency + 1 < trading_window, previous_date, NULL) AS previous_date",
        "next_date",
        "bar_count",
    )


def period_bound_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest date in a group."""
    return [
        F.expr("min(trade_date) AS period_start"),
        F.expr("max(trade_date) AS period_end"),
    ]


def get_trading_period(windows: DataFrame) -> DataFrame:
    """Return the earliest and latest date in each scenario's window."""
    return windows.groupBy("scenario_id").agg(*period_bound_aggregates())


def _validate_window_length(num_dates: int) -> None:
    if num_dates < 1:
        raise ValueError(f"a window needs at least one date, got {num_dates}")
