"""Greedy strategy variants: alternative weightings, top-k selection, longer holding periods and compounding."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import month_index_sql
from marketframe.functions.draws import DEFAULT_SEED, seeded_digest
from marketframe.functions.prices import (
    FACTOR,
    GAIN,
    TRADED_FACTOR,
    all_finite,
    all_positive,
)
from marketframe.operators.bars import (
    SIGNAL_PRICES,
    SYMBOL_WINDOW_SPEC,
    filter_gainers,
    deduplicate_and_join_calendar,
    filter_valid_bars,
    with_next_bar,
)
from marketframe.operators.calendar import (
    TRADE_DIRECTIONS,
    join_scenario_windows,
    join_calendar,
    filter_recent_bars,
    restrict_to_window,
    build_trading_calendar,
    max_window_length,
)
from marketframe.operators.partitioning import aggregate_per_step, get_partition_count
from marketframe.sources.scratch import checkpoint

CLOSE_BASES = ("adj_close", "close_price")
# SQL templates for a bar's weight in the daily allocation, parameterized by the close price column.
WEIGHTINGS = {
    "absolute": "greatest({close} - open_price, 0)",
    "relative": "greatest({close} - open_price, 0) / open_price",
}

# Scores within this tolerance are treated as tied when selecting a portfolio size.
SCORE_TOLERANCE = 1e-9


def backtest_rule_grid(bars: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Backtest each scenario for all eight combinations of trade direction, close and weighting in one shuffle."""
    valid_bars = filter_valid_bars(bars).filter(all_finite("close_price"))
    calendar = checkpoint(
        build_trading_calendar(valid_bars, window=max_window_length(scenarios))
    )
    rules = list(product(TRADE_DIRECTIONS, CLOSE_BASES, WEIGHTINGS))

    weight_exprs = [
        f"sum({WEIGHTINGS[weighting].format(close=close_col)}) AS {close_col}_{weighting}"
        for close_col, weighting in product(CLOSE_BASES, WEIGHTINGS)
    ]
    factor_exprs = [
        f"sum({close_col} / open_price) AS {close_col}_factor"
        for close_col in CLOSE_BASES
    ]
    symbol_days = aggregate_per_step(
        restrict_to_window(valid_bars, calendar),
        "symbol",
        "trade_date",
        *weight_exprs,
        *factor_exprs,
    )

    def build_trade_factor_sql(trade_on: str, close_col: str) -> str:
        date_col, offset = TRADE_DIRECTIONS[trade_on]
        is_adjacent = (
            f"lag(trade_date, {offset}) OVER ({SYMBOL_WINDOW_SPEC}) = {date_col}"
        )
        return f"if({is_adjacent}, lag({close_col}_factor, {offset}) OVER ({SYMBOL_WINDOW_SPEC}), 0) AS {trade_on}_{close_col}"

    def build_outcome_sql(trade_on: str, close_col: str, weighting: str) -> str:
        date_col, offset = TRADE_DIRECTIONS[trade_on]
        return f"""struct(
            '{trade_on}' AS trade_on, '{close_col}' AS close_basis, '{weighting}' AS weighting,
            if({date_col} IS NULL, NULL, recency + {offset}) AS trade_recency,
            try_divide(sum({close_col}_{weighting} * {trade_on}_{close_col}), sum({close_col}_{weighting})) AS unit_value)"""

    signals = (
        join_calendar(symbol_days, calendar, "recency", "previous_date", "next_date")
        .selectExpr(
            "*",
            *(
                build_trade_factor_sql(*pair)
                for pair in product(TRADE_DIRECTIONS, CLOSE_BASES)
            ),
        )
        .groupBy("recency", "previous_date", "next_date")
        .agg(
            F.array(*(F.expr(build_outcome_sql(*rule)) for rule in rules)).alias(
                "outcomes"
            )
        )
        .select("recency", F.inline("outcomes"))
    )
    is_active = "trade_recency < trading_window AND unit_value IS NOT NULL"
    return (
        join_scenario_windows(signals, scenarios)
        .groupBy("scenario_id", "trade_on", "close_basis", "weighting")
        .agg(
            F.expr(f"count_if({is_active}) * max(daily_limit) AS invested"),
            F.expr(f"sum(if({is_active}, daily_limit * unit_value, 0)) AS gross_value"),
        )
    )


def backtest_top_gainers(bars: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the next-day value of one unit invested in the top k gainers, per signal date and ``top_k`` in ``sizes``.

    Returns ``recency``, ``next_date``, ``top_k``, ``positions``, ``unit_value`` and ``unit_unfilled``;
    the last two are null when there are no gainers. Spark applies the rank limit in each task before
    the shuffle (for sizes up to 1,000), which avoids moving all of a date's bars to one partition.
    """
    ranked = (
        with_next_bar(bars, SIGNAL_PRICES, FACTOR)
        .filter("next_date IS NOT NULL")
        .selectExpr("recency", "next_date", "bar_id", "next_factor", f"{GAIN} AS gain")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY recency ORDER BY gain DESC, bar_id) AS place",
        )
        .filter(f"place <= {max(sizes)}")
    )
    return (
        ranked.withColumn("top_k", F.explode(F.lit(list(sizes))))
        .filter("place <= top_k")
        .groupBy("recency", "next_date", "top_k")
        .agg(
            F.expr("count_if(gain > 0) AS positions"),
            F.expr(
                "try_divide(sum(gain * coalesce(next_factor, 0)), sum(gain)) AS unit_value"
            ),
            F.expr(
                "try_divide(sum(if(next_factor IS NULL, gain, 0)), sum(gain)) AS unit_unfilled"
            ),
        )
    )


def top_gainers_backtest(
    bars: DataFrame, sizes: Sequence[int], daily_limit: float, window: int
) -> DataFrame:
    """Run the next-day backtest on each day's ``top_k`` gainers, returning one row per portfolio size."""
    all_sizes = bars.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sizes))).alias("top_k")
    )
    daily_results = backtest_top_gainers(
        filter_recent_bars(bars.filter(all_positive(*SIGNAL_PRICES)), window), sizes
    )
    return (
        daily_results.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("top_k")
        .agg(
            F.expr("coalesce(sum(positions), 0) AS positions"),
            (F.count("unit_value") * float(daily_limit)).alias("invested"),
            (F.expr("coalesce(sum(unit_value), 0)") * daily_limit).alias("gross_value"),
            (F.expr("coalesce(sum(unit_unfilled), 0)") * daily_limit).alias(
                "unfilled_amount"
            ),
        )
    )


def run_walk_forward_selection(
    bars: DataFrame, sizes: Sequence[int], train_months: int = 12
) -> DataFrame:
    """For each month, select the best ``top_k`` over the trailing training window and score it out of sample.

    The daily score is the gross return. Capital is held as cash when there is no gainer or no bar.
    """
    train_window = f"(PARTITION BY top_k ORDER BY month_no RANGE BETWEEN {train_months} PRECEDING AND 1 PRECEDING)"
    candidates = (
        backtest_top_gainers(bars, sizes)
        .groupBy("top_k", F.expr("trunc(next_date, 'month') AS month_start"))
        .agg(
            F.expr("sum(coalesce(unit_value + unit_unfilled, 1)) AS score"),
            F.expr("count(*) AS days"),
        )
        .selectExpr("*", f"{month_index_sql('month_start')} AS month_no")
        .selectExpr(
            "month_start",
            "top_k",
            f"sum(score) OVER {train_window} / sum(days) OVER {train_window} AS train_score",
            "score / days AS test_score",
            f"count(*) OVER {train_window} AS months",
        )
        .filter(F.col("months") == train_months)
    )
    return (
        candidates.selectExpr(
            "*", "max(train_score) OVER (PARTITION BY month_start) AS best_score"
        )
        .filter(F.expr("best_score - train_score") <= SCORE_TOLERANCE)
        .groupBy("month_start")
        .agg(F.expr("min(struct(top_k, train_score, test_score)) AS choice"))
        .select("month_start", "choice.*")
    )


def backtest_holding_periods(
    bars: DataFrame, holding_periods: Sequence[int], daily_limit: float
) -> DataFrame:
    """Backtest buying gainers at the close and selling ``hold_days`` trading dates later, per holding period and year.

    A symbol with no bar on the exit date is sold at its last available price and counted as a stale exit.
    """

    def build_exit_sql(hold_days: int) -> str:
        holding_window = f"(PARTITION BY symbol ORDER BY recency DESC RANGE BETWEEN CURRENT ROW AND {hold_days} FOLLOWING)"
        return f"""struct(
            {hold_days} AS hold_days,
            last(adj_close) OVER {holding_window} AS exit_price,
            last(recency) OVER {holding_window} > recency - {hold_days} AS stale)"""

    bars_with_recency = deduplicate_and_join_calendar(bars, SIGNAL_PRICES, "recency")
    daily_results = (
        filter_gainers(
            bars_with_recency.withColumn(
                "sales", F.array(*map(F.expr, map(build_exit_sql, holding_periods)))
            )
        )
        .select("*", F.inline("sales"))
        .filter("recency >= hold_days")
        .groupBy("hold_days", "trade_date")
        .agg(
            F.expr("count(*) AS positions"),
            F.expr("count_if(stale) AS stale_exits"),
            F.expr(
                "sum(change * (exit_price / adj_close)) / sum(change) AS unit_value"
            ),
        )
    )
    return daily_results.groupBy(
        "hold_days", F.expr("year(trade_date) AS signal_year")
    ).agg(
        F.expr("sum(positions) AS positions"),
        F.expr("sum(stale_exits) AS stale_exits"),
        (F.count("*") * float(daily_limit)).alias("invested"),
        (F.sum("unit_value") * daily_limit).alias("gross_value"),
    )


def compute_reinvested_growth(
    bars: DataFrame, price_cols: Sequence[str], factor_expr: str
) -> DataFrame:
    """Compute daily growth factors for a portfolio of the previous date's gainers and for an equal-weight portfolio.

    ``greedy_growth`` is null after a date with no gainers. Allocations with no matching bar are held
    as cash. ``equal_growth`` is the mean of ``factor_expr`` over the date's bars.
    """
    return (
        with_next_bar(bars, price_cols, factor_expr)
        .groupBy("trade_date")
        .agg(
            F.expr(
                f"try_divide(sum({GAIN} * coalesce(next_factor, 1)), sum({GAIN})) AS ahead"
            ),
            F.expr(f"avg({factor_expr}) AS equal_growth"),
        )
        .selectExpr(
            "trade_date",
            "lag(ahead) OVER (ORDER BY trade_date) AS greedy_growth",
            "equal_growth",
        )
    )


def compute_equity_curve(bars: DataFrame, fund: float) -> DataFrame:
    """Compute the equity curve and running peak of a fund that is fully reinvested every day.

    Growth uses unadjusted prices, because the gap between adjusted and raw prices would compound.
    """
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        compute_reinvested_growth(bars, [*SIGNAL_PRICES, "close_price"], TRADED_FACTOR)
        .select(
            "trade_date",
            (
                F.product(F.expr("coalesce(greedy_growth, 1)")).over(cumulative_window)
                * fund
            ).alias("fund_value"),
        )
        .withColumn("peak_value", F.max("fund_value").over(cumulative_window))
        .selectExpr("*", "fund_value / peak_value AS peak_ratio")
    )


def backtest_random_baskets(
    bars: DataFrame,
    daily_limit: float,
    window: int,
    *,
    trials: int,
    basket_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the next-day backtest on ``trials`` randomly sampled baskets that share one trading calendar.

    The baskets hold at most ``trials * basket_size`` symbols, so they are broadcast and only the
    matching bars are shuffled.
    """
    valid_bars = filter_valid_bars(bars)
    calendar = checkpoint(build_trading_calendar(valid_bars, window=window))
    symbols = (
        restrict_to_window(valid_bars, calendar)
        .select("symbol")
        .distinct()
        .repartition(get_partition_count(bars))
    )
    sampling_window = Window.partitionBy("trial").orderBy(
        seeded_digest(seed, "trial", "symbol"), "symbol"
    )
    sampled_symbols = checkpoint(
        symbols.selectExpr("symbol", f"explode(sequence(0, {trials - 1})) AS trial")
        .withColumn("place", F.row_number().over(sampling_window))
        .filter(F.col("place") <= basket_size)
    )
    symbol_days = (
        join_calendar(
            valid_bars.join(F.broadcast(sampled_symbols), "symbol", "left_semi"),
            calendar,
            "next_date",
        )
        .groupBy("symbol", "trade_date", "next_date")
        .agg(F.expr(f"sum({GAIN}) AS gain"), F.expr(f"sum({FACTOR}) AS factor"))
    )
    has_next_bar = f"lead(trade_date) OVER ({SYMBOL_WINDOW_SPEC}) = next_date"
    daily_results = (
        symbol_days.selectExpr(
            "*",
            f"if({has_next_bar}, lead(factor) OVER ({SYMBOL_WINDOW_SPEC}), 0) AS next_factor",
        )
        .filter("gain > 0 AND next_date IS NOT NULL")
        .join(F.broadcast(sampled_symbols), "symbol")
        .groupBy("trial", "trade_date")
        .agg(F.expr("sum(gain * next_factor) / sum(gain) AS unit_value"))
    )
    baskets = sampled_symbols.groupBy("trial").agg(
        F.expr("sort_array(collect_list(struct(place, symbol))).symbol AS basket")
    )
    totals = daily_results.groupBy("trial").agg(
        F.expr("count(*) AS active_days"), F.expr("sum(unit_value) AS unit_value")
    )
    return baskets.join(totals, "trial", "left").select(
        "trial",
        "basket",
        (F.expr("coalesce(active_days, 0)") * float(daily_limit)).alias("invested"),
        (F.expr("coalesce(unit_value, 0)") * daily_limit).alias("gross_value"),
    )
