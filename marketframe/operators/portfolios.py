"""Batch backtests, valuations and risk metrics for user portfolios, each with its own symbols and date range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import month_index_sql
from marketframe.functions.draws import DEFAULT_SEED
from marketframe.functions.percentiles import (
    REPORT_LEVELS,
    percentile_column_name,
    sorted_percentile,
)
from marketframe.functions.prices import FACTOR, GAIN
from marketframe.operators.bars import (
    SYMBOL_WINDOW_SPEC,
    get_closing_prices,
    compute_daily_growth,
    with_gross_factor,
    filter_valid_bars,
)
from marketframe.operators.benchmark import with_bootstrap_weights
from marketframe.operators.calendar import join_calendar
from marketframe.operators.holdings import (
    filter_funded_portfolios,
    explode_member_histories,
    get_member_histories,
    compute_portfolio_means,
)
from marketframe.operators.partitioning import aggregate_per_step

# A value counts as below a threshold only if the difference exceeds this allowance for floating-point error.
FLOAT_TOLERANCE = 1e-12


def portfolio_backtest(
    portfolios: DataFrame, bars: DataFrame, daily_limit: float
) -> DataFrame:
    """Run the next-day greedy backtest for each portfolio, using its members' trading dates as the calendar.

    A position is filled if and only if its symbol's next bar falls on the portfolio's next date, so
    the next bar is read with ``lead``, which avoids joining positions to bars.
    """
    signals = _aggregate_by_symbol_and_date(bars).selectExpr(
        "symbol",
        "trade_date",
        "gain",
        f"lead(trade_date) OVER ({SYMBOL_WINDOW_SPEC}) AS fill_date",
        f"gain * lead(factor_sum) OVER ({SYMBOL_WINDOW_SPEC}) AS proceeds",
    )
    later_dates_window = "(PARTITION BY portfolio_id ORDER BY trade_date DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_totals = (
        explode_member_histories(portfolios, signals)
        .groupBy("portfolio_id", "trade_date", "fill_date")
        .agg(F.expr("sum(gain) AS gain"), F.expr("sum(proceeds) AS proceeds"))
        .selectExpr("*", f"min(trade_date) OVER {later_dates_window} AS next_date")
        .groupBy("portfolio_id", "trade_date")
        .agg(
            F.expr("sum(if(next_date IS NULL, 0, gain)) AS gain"),
            F.expr("sum(if(fill_date = next_date, proceeds, 0)) AS proceeds"),
            F.expr("sum(if(fill_date = next_date, 0, gain)) AS unfilled"),
        )
    )
    return daily_totals.groupBy("portfolio_id").agg(
        F.expr("min(trade_date) AS period_start"),
        F.expr("max(trade_date) AS period_end"),
        (F.expr("count_if(gain > 0)") * float(daily_limit)).alias("invested"),
        (F.expr("sum(if(gain > 0, proceeds / gain, 0))") * daily_limit).alias(
            "gross_value"
        ),
        (F.expr("sum(if(gain > 0, unfilled / gain, 0))") * daily_limit).alias(
            "unfilled_amount"
        ),
    )


def portfolio_bootstrap(
    portfolios: DataFrame, bars: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap the equal-weight benchmark for each portfolio's symbols, fund and date range."""
    weights = with_bootstrap_weights(bars.select("trade_date").distinct(), seed)
    daily_values = (
        explode_member_histories(
            filter_funded_portfolios(portfolios),
            _aggregate_by_symbol_and_date(bars).drop("gain"),
        )
        .groupBy("portfolio_id", "trade_date")
        .agg(F.expr("max(fund) * (sum(factor_sum) / sum(bar_count)) AS value"))
    )
    return (
        join_calendar(daily_values, weights, "weight")
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS trading_days"),
            F.expr(
                "sort_array(flatten(collect_list(array_repeat(value, weight)))) AS drawn"
            ),
        )
        .select(
            F.expr("portfolio_id"),
            F.expr("trading_days"),
            F.expr("bigint(size(drawn)) AS draws"),
            *(
                sorted_percentile("drawn", level).alias(percentile_column_name(level))
                for level in REPORT_LEVELS
            ),
        )
    )


def compute_value_at_risk(
    portfolios: DataFrame, bars: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute historical one-day value at risk at 95% and 99%, expected shortfall at 95%, and the worst loss."""
    tail_days = "int(ceil(size(losses) / 20))"
    tail_loss = f"aggregate(slice(losses, -{tail_days}, {tail_days}), 0D, (total, loss) -> total + loss)"
    return (
        compute_portfolio_means(
            filter_funded_portfolios(portfolios), compute_daily_growth(bars), "growth"
        )
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS trading_days"),
            F.expr("sort_array(collect_list(fund * (1 - growth))) AS losses"),
        )
        .filter(F.col("trading_days") >= min_days)
        .select(
            "portfolio_id",
            "trading_days",
            sorted_percentile("losses", 95).alias("var_95"),
            sorted_percentile("losses", 99).alias("var_99"),
            F.expr(f"{tail_loss} / {tail_days} AS shortfall_95"),
            F.expr("element_at(losses, -1) AS worst_loss"),
        )
    )


def count_value_at_risk_breaches(
    portfolios: DataFrame, bars: DataFrame, lookback_days: int = 250, level: float = 5
) -> DataFrame:
    """Count the days on which portfolio growth fell below the ``level`` percentile of the prior ``lookback_days``."""

    # A sliding SQL window would recompute the percentile from scratch for every row.
    @F.arrow_udf("ARRAY<DOUBLE>")
    def compute_thresholds(series: pa.Array) -> pa.Array:
        thresholds = [
            _compute_trailing_percentiles(
                values.values.to_numpy(), lookback_days, level
            )
            for values in series
        ]
        return pa.array(thresholds, pa.list_(pa.float64()))

    is_breach = f"tested.growth < threshold - {FLOAT_TOLERANCE}"
    return (
        compute_portfolio_means(portfolios, compute_daily_growth(bars), "growth")
        .groupBy("portfolio_id")
        .agg(F.expr("sort_array(collect_list(struct(trade_date, growth))) AS days"))
        .filter(f"size(days) > {lookback_days}")
        .select(
            "portfolio_id",
            F.expr(f"slice(days, {lookback_days + 1}, size(days)) AS tested"),
            compute_thresholds("days.growth").alias("threshold"),
        )
        .selectExpr("portfolio_id", "inline(arrays_zip(tested, threshold))")
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS tested_days"),
            F.expr(f"count_if({is_breach}) AS breaches"),
            F.expr(f"max(if({is_breach}, tested.trade_date, NULL)) AS last_breach"),
            F.expr("avg(threshold) AS mean_threshold"),
        )
    )


def compute_buy_and_hold_value(portfolios: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the month-end value of each portfolio under an equal-weight buy-and-hold strategy.

    An allocation is held as cash until its symbol's first price and keeps its value across gaps. Each
    member's last price of a month is forward-filled until its next price, and a running sum carries its
    final price through the remaining months.
    """
    prices = get_closing_prices(bars).selectExpr(
        "*",
        f"{month_index_sql('trade_date')} AS month_no",
        f"lead({month_index_sql('trade_date')}) OVER ({SYMBOL_WINDOW_SPEC}) AS next_month_no",
    )
    zipped_history = "arrays_zip(history.trade_date, history.adj_close, history.month_no, history.next_month_no)"
    month_ends = (
        get_member_histories(filter_funded_portfolios(portfolios), prices)
        .selectExpr(
            "*",
            "get(history.trade_date, 0) AS entry_date",
            "get(history.adj_close, 0) AS paid",
        )
        .selectExpr("*", f"posexplode({zipped_history}) AS (index, day)")
        .selectExpr("*", "day.*", "index = day_count - 1 AS is_last")
        .filter("is_last OR next_month_no > month_no")
    )
    monthly_totals = (
        month_ends.selectExpr(
            "*",
            "explode(sequence(month_no, if(is_last, month_no, next_month_no - 1))) AS held_in",
        )
        .groupBy("portfolio_id", "fund", "member_count", "held_in")
        .agg(
            F.expr("max(if(held_in = month_no, trade_date, NULL)) AS valued_on"),
            F.expr(f"count_if(held_in = {month_index_sql('entry_date')}) AS bought"),
            F.expr("sum(if(is_last, 0, adj_close / paid)) AS moving"),
            F.expr("sum(if(is_last, adj_close / paid, 0)) AS settled"),
        )
    )
    running_window = "(PARTITION BY portfolio_id ORDER BY held_in)"
    cash = f"(member_count - sum(bought) OVER {running_window})"
    return monthly_totals.filter("valued_on IS NOT NULL").selectExpr(
        "portfolio_id",
        "trunc(valued_on, 'month') AS month_start",
        "valued_on",
        f"int(sum(bought) OVER {running_window}) AS members_bought",
        f"fund / member_count * ({cash} + moving + sum(settled) OVER {running_window}) AS market_value",
    )


def with_plateau_flag(prices: DataFrame, plateau_days: int) -> DataFrame:
    """Add ``levels_off``, which is true if none of the symbol's next ``plateau_days`` prices exceeds the current one.

    The first flagged price after an entry is always the high since that entry, so one flag works for all portfolios.
    """
    lookahead_window = (
        f"({SYMBOL_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND {plateau_days} FOLLOWING)"
    )
    return prices.selectExpr(
        "*", f"adj_close >= max(adj_close) OVER {lookahead_window} AS levels_off"
    )


def find_stop_loss_plateau_exits(
    portfolios: DataFrame,
    bars: DataFrame,
    stop_ratio: float = 0.9,
    plateau_days: int = 20,
) -> DataFrame:
    """Find the exit date and reason for each holding.

    A holding is sold at or below ``stop_ratio`` of its entry price, after ``plateau_days`` prices
    without a new high, or otherwise at its last price.
    """
    prices = with_plateau_flag(get_closing_prices(bars), plateau_days)
    prices_until_plateau = (
        "slice(history.adj_close, 1, int(least(plateau_at, day_count)))"
    )
    stop_loss_flags = f"transform({prices_until_plateau}, price -> price <= {float(stop_ratio)}D * paid)"
    return (
        get_member_histories(portfolios, prices)
        .filter("day_count > 0")
        .selectExpr(
            "*",
            "history.adj_close[0] AS paid",
            f"nullif(array_position(history.levels_off, true), 0) + {plateau_days} AS plateau_at",
        )
        .selectExpr(
            "*", f"nullif(array_position({stop_loss_flags}, true), 0) AS stop_at"
        )
        .selectExpr("*", "int(least(stop_at, plateau_at, day_count)) AS exit_at")
        .selectExpr(
            "portfolio_id",
            "symbol",
            "history.trade_date[0] AS entry_date",
            "element_at(history.trade_date, exit_at) AS exit_date",
            "CASE exit_at WHEN stop_at THEN 'stop_loss' WHEN plateau_at THEN 'plateau' ELSE 'period_end' END AS reason",
            "element_at(history.adj_close, exit_at) / paid AS growth",
        )
    )


def find_loss_days(
    portfolios: DataFrame, bars: DataFrame, threshold: float
) -> DataFrame:
    """Find the dates on which a funded portfolio's mean factor is below ``threshold``.

    Assumes one bar per symbol and date.
    """
    return (
        explode_member_histories(
            filter_funded_portfolios(portfolios),
            with_gross_factor(bars).select("symbol", "trade_date", "factor"),
        )
        .groupBy("portfolio_id", "trade_date")
        .agg(
            F.expr("int(count(*)) AS priced_members"),
            F.expr("avg(factor) AS mean_factor"),
            F.expr("max(fund) * (1 - avg(factor)) AS loss"),
        )
        .filter(threshold - F.col("mean_factor") > FLOAT_TOLERANCE)
    )


def _aggregate_by_symbol_and_date(bars: DataFrame) -> DataFrame:
    """Sum the valid bars per symbol and date, which is sufficient for any strategy that is linear in the bars."""
    aggregates = (
        "count(*) AS bar_count",
        f"sum({FACTOR}) AS factor_sum",
        f"sum({GAIN}) AS gain",
    )
    return aggregate_per_step(
        filter_valid_bars(bars), "symbol", "trade_date", *aggregates
    )


def _compute_trailing_percentiles(
    values: np.ndarray, window_size: int, level: float
) -> np.ndarray:
    """Compute the interpolated percentile of the preceding ``window_size`` values for each value with a full window."""
    position = level / 100 * (window_size - 1)
    sorted_windows = np.sort(
        np.lib.stride_tricks.sliding_window_view(values[:-1], window_size), axis=1
    )
    lower = sorted_windows[:, int(np.floor(position))]
    upper = sorted_windows[:, int(np.ceil(position))]
    return lower + position % 1 * (upper - lower)
