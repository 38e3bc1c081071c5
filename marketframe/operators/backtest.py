"""Greedy momentum backtest: allocate a daily budget to each day's gainers in proportion to absolute gain.

Each position is bought at the open of an adjacent trading date and sold at its adjusted close. The
budget resets daily, values include the principal, and a position with no matching bar is valued at 0.

All amounts scale linearly with the budget, so the bars are aggregated once into a unit ledger with
one row per date for a budget of 1. Any number of scenarios can then be evaluated without rescanning
the bars. These functions expect valid bars and do not deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import FACTOR, GAIN
from marketframe.operators.bars import (
    SYMBOL_WINDOW_SPEC,
    filter_gainers,
    with_gross_factor,
)
from marketframe.operators.calendar import (
    NEWEST_FIRST,
    direction,
    join_scenario_windows,
    join_calendar,
    period_bound_aggregates,
    build_trading_calendar,
    max_window_length,
)
from marketframe.operators.partitioning import has_hot_key, tiled_join
from marketframe.sources.scratch import checkpoint

GAINERS = "count_if(adj_close > open_price) AS gainers"
GAIN_TOTAL = f"sum({GAIN}) AS gain_total"
MEAN_FACTOR = f"avg({FACTOR}) AS mean_factor"


def daily_gain_total(bars: DataFrame) -> DataFrame:
    """Compute each date's market breadth, total gain, and the top gainer's share of that total."""
    daily_stats = bars.groupBy("trade_date").agg(
        F.expr(GAINERS),
        F.expr("count_if(adj_close = open_price) AS flat"),
        F.expr("count_if(adj_close < open_price) AS losers"),
        F.expr(GAIN_TOTAL),
        F.expr("max(adj_close - open_price) AS top_gain"),
    )
    return daily_stats.selectExpr(
        "*", "if(gainers > 0, top_gain / gain_total, NULL) AS top_share"
    ).drop("top_gain")


def allocate_proportional(
    bars: DataFrame, daily_limit: float, window: int, *, trade_on: str
) -> DataFrame:
    """Return one position per gaining bar: ``bar_id``, ``signal_date``, ``trade_date``, ``symbol`` and ``amount``."""
    adjacent_date_col = direction(trade_on).neighbour
    calendar = build_trading_calendar(bars, GAIN_TOTAL, window=window).filter(
        f"{adjacent_date_col} IS NOT NULL"
    )
    return join_calendar(
        filter_gainers(bars), calendar, adjacent_date_col, "gain_total"
    ).select(
        F.expr("bar_id"),
        F.expr("trade_date AS signal_date"),
        F.expr(f"{adjacent_date_col} AS trade_date"),
        F.expr("symbol"),
        (F.expr("change / gain_total") * daily_limit).alias("amount"),
    )


def value_positions(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each position to every bar with the same symbol and trade date, and compute each trade's gross value."""
    fills = with_gross_factor(bars).selectExpr(
        "bar_id AS trade_bar_id", "trade_date", "symbol", "factor"
    )
    join_keys = ["symbol", "trade_date"]
    trades = (
        tiled_join(positions, fills, join_keys)
        if has_hot_key(bars, *join_keys)
        else positions.join(fills, join_keys)
    )
    return trades.selectExpr(
        "bar_id AS signal_bar_id",
        "trade_bar_id",
        "trade_date",
        "symbol",
        "amount",
        "factor",
        "amount * factor AS gross_value",
    )


def trading_days(
    bars: DataFrame, *, trade_on: str, window: int | Column | None = None
) -> DataFrame:
    """Build the trading calendar with the daily aggregates used by both the backtest and the benchmark.

    ``gain_total`` and ``mean_factor`` aggregate the date's own bars. ``positions`` counts the
    gainers traded on that date, and ``signal_recency`` identifies their signal date. Both are
    null for the date that has no corresponding signal date.
    """
    offset = direction(trade_on).step
    return build_trading_calendar(
        bars, GAINERS, GAIN_TOTAL, MEAN_FACTOR, window=window
    ).selectExpr(
        "*",
        f"lag(gainers, {offset}) OVER {NEWEST_FIRST} AS positions",
        f"lag(recency, {offset}) OVER {NEWEST_FIRST} AS signal_recency",
    )


def symbol_trades(bars: DataFrame, calendar: DataFrame, *, trade_on: str) -> DataFrame:
    """Compute trade results for a budget of 1, for each ``symbol`` and ``trade_date`` with a position.

    Returns ``positions``, ``unit_amount``, ``unit_value`` and ``unit_unfilled``. Each bar is unpivoted
    into a signal row for the adjacent date and a price row for its own date. The total over all
    signal-price pairs equals the product of their sums, so one aggregation replaces a join. Duplicate
    bars are pre-aggregated before the shuffle instead of causing join fan-out after it.
    """
    adjacent_date_col = direction(trade_on).neighbour
    unpivoted = join_calendar(
        bars, calendar, adjacent_date_col, "gain_total"
    ).selectExpr(
        "symbol",
        f"""stack(2,
            {adjacent_date_col}, if({GAIN} > 0, {GAIN} / gain_total, NULL), NULL,
            trade_date, NULL, {FACTOR}) AS (trade_date, share, factor)""",
    )
    return (
        unpivoted.filter(
            "trade_date IS NOT NULL AND coalesce(share, factor) IS NOT NULL"
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.expr("count(share) AS positions"),
            F.expr("sum(share) AS unit_amount"),
            F.expr("sum(factor) AS factor_sum"),
        )
        .filter("positions > 0")
        .selectExpr(
            "symbol",
            "trade_date",
            "positions",
            "unit_amount",
            "coalesce(unit_amount * factor_sum, 0) AS unit_value",
            "if(factor_sum IS NULL, unit_amount, 0) AS unit_unfilled",
        )
    )


def unit_ledger(
    bars: DataFrame, *, trade_on: str, window: int | Column | None = None
) -> DataFrame:
    """Return ``trading_days`` with each date's ``unit_value`` and ``unit_unfilled`` for a budget of 1."""
    calendar = checkpoint(trading_days(bars, trade_on=trade_on, window=window))
    daily_totals = (
        symbol_trades(bars, calendar, trade_on=trade_on)
        .groupBy("trade_date")
        .agg(
            F.expr("sum(unit_value) AS unit_value"),
            F.expr("sum(unit_unfilled) AS unit_unfilled"),
        )
    )
    return calendar.join(F.broadcast(daily_totals), "trade_date", "left").withColumns(
        {
            name: F.expr(f"coalesce({name}, 0)")
            for name in ("unit_value", "unit_unfilled")
        }
    )


def scenario_days(calendar: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario and date in its window.

    ``signalled`` is true if the signal date is also inside the window. ``active`` is true
    if that signal date also has at least one gainer, meaning the budget is invested.
    """
    signal_in_window = "coalesce(signal_recency < trading_window, false)"
    return join_scenario_windows(calendar, scenarios).selectExpr(
        "*",
        f"{signal_in_window} AS signalled",
        f"{signal_in_window} AND positions > 0 AS active",
    )


def scenario_ledger(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Expand the unit ledger to one row per scenario and date using ``scenario_days``."""
    return scenario_days(
        unit_ledger(bars, trade_on=trade_on, window=max_window_length(scenarios)),
        scenarios,
    )


def scenario_calendar(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Return ``scenario_days`` without trade results, which is enough to compute capital and avoids shuffling bars."""
    return scenario_days(
        trading_days(bars, trade_on=trade_on, window=max_window_length(scenarios)),
        scenarios,
    )


def capital_columns() -> list[Column]:
    """Return aggregate expressions for a scenario's number of active days and invested capital."""
    return [
        F.expr("count_if(active) AS active_days"),
        F.expr("count_if(active) * max(daily_limit) AS invested"),
    ]


def result_columns() -> list[Column]:
    """Return aggregate expressions for a scenario ledger's gross value and unfilled amount."""
    return [
        F.expr("sum(if(active, daily_limit * unit_value, 0)) AS gross_value"),
        F.expr("sum(if(active, daily_limit * unit_unfilled, 0)) AS unfilled_amount"),
    ]


def invested_capital(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Compute ``active_days`` and ``invested`` for each scenario, including unfilled positions."""
    return (
        scenario_calendar(bars, scenarios, trade_on=trade_on)
        .groupBy("scenario_id")
        .agg(*capital_columns())
    )


def daily_portfolio_value(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Compute the cost and gross value of the positions for each scenario and trade date."""
    return (
        scenario_ledger(bars, scenarios, trade_on=trade_on)
        .filter("signalled")
        .selectExpr(
            "scenario_id",
            "trade_date",
            "positions",
            "if(active, daily_limit, 0) AS invested",
            "daily_limit * unit_value AS gross_value",
            "daily_limit * unit_unfilled AS unfilled_amount",
        )
    )


def total_gross_value(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Sum each scenario's daily gross values without compounding. A window too short for a trade yields 0."""
    ledger = scenario_ledger(bars, scenarios, trade_on=trade_on)
    return (
        ledger.groupBy("scenario_id")
        .agg(*result_columns())
        .select("scenario_id", "gross_value")
    )


def momentum_backtest(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Return the period, invested capital and trade results for each scenario with a non-empty window."""
    ledger = scenario_ledger(bars, scenarios, trade_on=trade_on)
    return ledger.groupBy("scenario_id").agg(
        *period_bound_aggregates(), *capital_columns(), *result_columns()
    )


def compute_next_day_ledger(bars: DataFrame, daily_limit: float) -> DataFrame:
    """Compute the daily results of trading the previous date's gainers. Expects one bar per symbol and date.

    Columns: ``trade_date``, ``signal_date`` (null on the earliest date), ``invested`` and ``gross_value``.
    The bars are scanned once and no precomputed calendar is needed, because among a date's positions,
    only those with the earliest next bar can be filled.
    """
    signals = (
        bars.selectExpr(
            "trade_date",
            f"{GAIN} AS gain",
            f"lead(trade_date) OVER ({SYMBOL_WINDOW_SPEC}) AS fill_date",
            f"{GAIN} * lead({FACTOR}) OVER ({SYMBOL_WINDOW_SPEC}) AS proceeds",
        )
        .groupBy("trade_date", "fill_date")
        .agg(F.expr("sum(gain) AS gain"), F.expr("sum(proceeds) AS proceeds"))
        .groupBy("trade_date")
        .agg(
            F.expr("min(fill_date) AS fill_date"),
            F.expr("try_divide(min_by(proceeds, fill_date), sum(gain)) AS unit_value"),
            F.expr("sum(gain) > 0 AS active"),
        )
    )
    unit_value = F.expr(
        "if(signal.active AND signal.fill_date = trade_date, signal.unit_value, 0)"
    )
    return signals.selectExpr(
        "trade_date", "lag(struct(*)) OVER (ORDER BY trade_date) AS signal"
    ).select(
        "trade_date",
        F.expr("signal.trade_date AS signal_date"),
        (F.expr("if(signal.active, 1D, 0D)") * daily_limit).alias("invested"),
        (unit_value * daily_limit).alias("gross_value"),
    )
