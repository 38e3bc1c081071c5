"""Base transformations of the bar table shared by downstream analyses.

Backtests use all *valid* bars, including duplicates. Time series use the *latest* bar per symbol
and date, which limits each symbol to one row per calendar day and bounds every per-symbol window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import (
    FACTOR,
    TRADED_FACTOR,
    is_valid_bar,
    all_positive,
)
from marketframe.operators.calendar import join_calendar, build_trading_calendar
from marketframe.operators.partitioning import (
    repartition_by_row_count,
    compute_key_stats,
    get_latest_per_step,
)

# Window specification for a symbol's history in date order.
SYMBOL_WINDOW_SPEC = "PARTITION BY symbol ORDER BY trade_date"

# Price columns compared by the greedy strategy, and the unadjusted (as-traded) price columns.
SIGNAL_PRICES = ("open_price", "adj_close")
TRADED_PRICES = ("open_price", "close_price")

# Intraday returns are clipped to this magnitude so that a misplaced decimal point cannot dominate a statistic.
MAX_ABS_RETURN = 0.2

# Symbols and pairs with fewer returns than this are excluded from statistical estimates.
MIN_RETURN_OBSERVATIONS = 60


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite, positive open and a finite adjusted close."""
    return bars.filter(is_valid_bar())


def filter_gainers(bars: DataFrame) -> DataFrame:
    """Keep bars whose adjusted close is strictly above the open, and add the absolute gain as ``change``."""
    return bars.filter("adj_close > open_price").selectExpr(
        "*", "adj_close - open_price AS change"
    )


def with_gross_factor(bars: DataFrame) -> DataFrame:
    """Add ``factor``, the gross return (including principal) from the open to the adjusted close."""
    return bars.selectExpr("*", f"{FACTOR} AS factor")


def deduplicate_bars(
    bars: DataFrame, price_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the last loaded bar per symbol and date among those whose ``price_cols`` are all finite and positive.

    Returns ``symbol``, ``trade_date``, ``bar_id``, ``price_cols`` and ``extra_cols``. Unless a symbol
    is a hot key, deduplication and all downstream per-symbol operations share a single shuffle.
    """
    valid_bars = bars.filter(all_positive(*price_cols)).select(
        "symbol", "trade_date", "bar_id", *price_cols, *extra_cols
    )
    key_stats = compute_key_stats(bars, "symbol")
    latest_bars = get_latest_per_step(
        valid_bars, ["symbol"], "trade_date", ["bar_id"], key_stats
    )
    return (
        repartition_by_row_count(latest_bars, key_stats.rows, "symbol")
        if key_stats.hot
        else latest_bars
    )


def deduplicate_and_join_calendar(
    bars: DataFrame, price_cols: Sequence[str], *calendar_cols: str
) -> DataFrame:
    """Apply ``deduplicate_bars`` and add ``calendar_cols`` from the trading calendar of the remaining bars."""
    return join_calendar(
        deduplicate_bars(bars, price_cols),
        build_trading_calendar(bars.filter(all_positive(*price_cols))),
        *calendar_cols,
    )


def with_next_bar(
    bars: DataFrame, price_cols: Sequence[str], factor_expr: str
) -> DataFrame:
    """Apply ``deduplicate_bars`` and add ``recency``, ``next_date`` and ``next_factor``.

    ``next_factor`` is ``factor_expr`` evaluated on the symbol's bar for the next trading date. It is
    null if the symbol has no bar on that exact date, even if it has a later one.
    """
    has_next_date_bar = f"lead(trade_date) OVER ({SYMBOL_WINDOW_SPEC}) = next_date"
    return deduplicate_and_join_calendar(
        bars, price_cols, "recency", "next_date"
    ).selectExpr(
        "*",
        f"if({has_next_date_bar}, lead({factor_expr}) OVER ({SYMBOL_WINDOW_SPEC}), NULL) AS next_factor",
    )


def get_closing_prices(bars: DataFrame) -> DataFrame:
    """Return the latest positive ``adj_close`` per ``symbol`` and ``trade_date``."""
    return deduplicate_bars(bars, ["adj_close"]).drop("bar_id")


def compute_daily_growth(bars: DataFrame) -> DataFrame:
    """Compute ``growth``, the ratio of each close to the previous available close. Drops each symbol's first date."""
    growth_expr = f"adj_close / lag(adj_close) OVER ({SYMBOL_WINDOW_SPEC}) AS growth"
    return (
        get_closing_prices(bars)
        .selectExpr("symbol", "trade_date", growth_expr)
        .filter("growth IS NOT NULL")
    )


def compute_intraday_returns(bars: DataFrame) -> DataFrame:
    """Compute ``move``, the clipped open-to-close return per symbol and date, from unadjusted prices."""
    return_expr = f"greatest(-{MAX_ABS_RETURN}D, least({MAX_ABS_RETURN}D, {TRADED_FACTOR} - 1)) AS move"
    return deduplicate_bars(bars, TRADED_PRICES).selectExpr(
        "symbol", "trade_date", return_expr
    )


def collect_return_histories(bars: DataFrame) -> DataFrame:
    """Collect intraday returns per ``symbol`` into parallel arrays: ``days`` (since the Unix epoch) and ``moves``."""
    histories = (
        compute_intraday_returns(bars)
        .groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(unix_date(trade_date) AS day, move)) AS history"
            )
        )
    )
    return histories.selectExpr(
        "symbol", "history.day AS days", "history.move AS moves"
    )
