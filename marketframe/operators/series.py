"""Per-symbol time series analysis: trends, streaks, drawdowns and round-trip trades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_date, years_before
from marketframe.functions.prices import all_positive
from marketframe.operators.bars import (
    SIGNAL_PRICES,
    SYMBOL_WINDOW_SPEC,
    get_closing_prices,
    compute_daily_growth,
    filter_gainers,
    deduplicate_and_join_calendar,
)
from marketframe.operators.ranking import with_running_totals
from marketframe.sources.scratch import checkpoint


def gainer_streaks(bars: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive trading dates on which a symbol gains. A flat, losing or missing bar ends one."""
    # Gaps and islands: within a streak, recency falls by 1 as the row number rises by 1, so their sum identifies it.
    return (
        filter_gainers(deduplicate_and_join_calendar(bars, SIGNAL_PRICES, "recency"))
        .selectExpr(
            "*", f"recency + row_number() OVER ({SYMBOL_WINDOW_SPEC}) AS streak"
        )
        .groupBy("symbol", "streak")
        .agg(
            F.expr("min(trade_date) AS first_date"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("int(count(*)) AS streak_days"),
            F.expr("sum(change) AS gain_total"),
            F.expr("min(recency) = 0 AS ongoing"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def lookback_growth(
    bars: DataFrame, as_of: date | str, lookbacks: Sequence[int]
) -> DataFrame:
    """Rank symbols by growth over lookback periods of whole calendar years. Ties share a rank.

    Each endpoint uses the latest price on or before its date. These as-of lookups are
    conditional aggregates, so each task shuffles one row per symbol.
    """

    def get_price_as_of(years: int) -> Column:
        return F.max(
            F.when(F.col("trade_date") <= years_before(as_of, years), F.col("price"))
        )

    start_prices = [
        F.struct(
            F.lit(years).alias("lookback_years"),
            get_price_as_of(years).alias("opening"),
        )
        for years in lookbacks
    ]
    growth_df = checkpoint(
        bars.filter(
            all_positive("adj_close")
            & (F.col("trade_date") <= F.lit(parse_date(as_of)))
        )
        .withColumn("price", F.struct("trade_date", "bar_id", "adj_close"))
        .groupBy("symbol")
        .agg(F.array(*start_prices).alias("starts"), F.max("price").alias("closing"))
        .select("symbol", "closing", F.inline("starts"))
        .filter("closing.trade_date > opening.trade_date")
        .selectExpr(
            "symbol",
            "lookback_years",
            "opening.trade_date AS from_date",
            "closing.trade_date AS to_date",
            "closing.adj_close / opening.adj_close AS growth",
        )
    )
    tie_counts = growth_df.groupBy("lookback_years", "growth").agg(
        F.count("*").alias("symbols")
    )
    ranks = with_running_totals(
        tie_counts, "lookback_years", [F.desc("growth")], "symbols"
    ).selectExpr("lookback_years", "growth", "running_sum - symbols + 1 AS growth_rank")
    return growth_df.join(ranks, ["lookback_years", "growth"]).select(
        *growth_df.columns, "growth_rank"
    )


def rolling_volatility(bars: DataFrame, days: int = 20) -> DataFrame:
    """Compute each symbol's rolling growth mean, sample standard deviation and minimum over full ``days`` windows."""
    # Spark re-aggregates a sliding frame for every row. Lags and plain arithmetic are equivalent and several times faster.
    lag_columns = [f"growth_{offset}" for offset in range(days)]
    lag_exprs = (
        f"lag(growth, {offset}) OVER ({SYMBOL_WINDOW_SPEC}) AS {name}"
        for offset, name in enumerate(lag_columns)
    )
    sum_of_squares = " + ".join(f"pow({name} - mean_growth, 2)" for name in lag_columns)
    return (
        compute_daily_growth(bars)
        .selectExpr("symbol", "trade_date", *lag_exprs)
        .filter(f"{lag_columns[-1]} IS NOT NULL")
        .selectExpr("*", f"({' + '.join(lag_columns)}) / {days} AS mean_growth")
        .selectExpr(
            "symbol",
            "trade_date",
            "mean_growth",
            f"sqrt(({sum_of_squares}) / {days - 1}) AS volatility",
            f"least({', '.join(lag_columns)}) AS worst_growth",
        )
    )


def symbol_drawdowns(bars: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates. Ties resolve to the earliest."""
    cumulative_window = (
        f"({SYMBOL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    # Dates with the same running peak form one drawdown period, starting on the date of that peak.
    drawdown_periods = (
        get_closing_prices(bars)
        .selectExpr("*", f"max(adj_close) OVER {cumulative_window} AS peak")
        .selectExpr(
            "*",
            "adj_close / peak AS ratio",
            f"lead(if(adj_close = peak, trade_date, NULL)) IGNORE NULLS OVER ({SYMBOL_WINDOW_SPEC}) AS recovery_date",
        )
        .groupBy("symbol", "peak")
        .agg(
            F.expr("min(trade_date) AS peak_date"),
            F.expr("min(struct(ratio, trade_date, recovery_date)) AS low"),
        )
    )
    return (
        drawdown_periods.groupBy("symbol")
        .agg(
            F.expr(
                "min(struct(low.ratio, low.trade_date AS trough_date, low.recovery_date, peak_date)) AS worst"
            )
        )
        .selectExpr(
            "symbol",
            "worst.ratio AS worst_ratio",
            *(
                f"if(worst.ratio < 1, worst.{name}, NULL) AS {name}"
                for name in ("peak_date", "trough_date", "recovery_date")
            ),
        )
    )


def simulate_stop_and_reenter_trades(
    bars: DataFrame, stop_ratio: float = 0.9
) -> DataFrame:
    """Simulate buying each symbol after a rise and selling at a trailing stop of ``stop_ratio`` times its peak.

    Each entry depends on the previous exit, which a window function cannot express. The symbol's history
    is folded with ``aggregate`` instead; the state holds the closed trades and the open position, if any.
    """
    trade_schema = "STRUCT<entry_date: DATE, exit_date: DATE, growth: DOUBLE>"
    position_schema = "STRUCT<entry_date: DATE, price: DOUBLE, peak: DOUBLE>"

    def append_trade_expr(exit_date: str, exit_price: str) -> str:
        trade_expr = f"struct(state.held.entry_date, {exit_date}, {exit_price} / state.held.price)"
        return f"array_append(state.closed, CAST({trade_expr} AS {trade_schema}))"

    trades_expr = f"""aggregate(
        history,
        struct(CAST(array() AS ARRAY<{trade_schema}>) AS closed, CAST(NULL AS {position_schema}) AS held),
        (state, day) -> CASE
            WHEN state.held IS NULL AND day.rose THEN struct(
                state.closed AS closed,
                struct(day.trade_date AS entry_date, day.adj_close AS price, day.adj_close AS peak) AS held)
            WHEN day.adj_close > state.held.peak THEN struct(
                state.closed AS closed,
                struct(state.held.entry_date AS entry_date, state.held.price AS price, day.adj_close AS peak) AS held)
            WHEN day.adj_close <= {float(stop_ratio)}D * state.held.peak THEN struct(
                {append_trade_expr("day.trade_date", "day.adj_close")} AS closed,
                CAST(NULL AS {position_schema}) AS held)
            ELSE state END,
        state -> if(state.held IS NULL, state.closed, {append_trade_expr("NULL", "element_at(history, -1).adj_close")}))"""
    return (
        get_closing_prices(bars)
        .selectExpr(
            "*", f"adj_close > lag(adj_close) OVER ({SYMBOL_WINDOW_SPEC}) AS rose"
        )
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, adj_close, rose))) AS history"
            )
        )
        .selectExpr("symbol", f"posexplode({trades_expr}) AS (index, trade)")
        .selectExpr("symbol", "index + 1 AS trade_no", "trade.*")
    )
