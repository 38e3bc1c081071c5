"""Performance attribution for the next-day backtest by symbol, sector and time period.

These functions expect valid bars and do not deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.percentiles import (
    REPORT_LEVELS,
    percentile_column_name,
    sorted_percentile,
)
from marketframe.operators.backtest import GAIN_TOTAL, symbol_trades, unit_ledger
from marketframe.operators.calendar import (
    join_scenario_windows,
    join_calendar,
    build_trading_calendar,
    max_window_length,
)
from marketframe.sources.scratch import checkpoint


def symbol_attribution(bars: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return the position count, invested amount, gross value and unfilled amount per scenario and symbol.

    Scenario windows are nested, so dates can be bucketed between consecutive window starts.
    Trades are pre-aggregated by symbol and bucket before the join to scenarios.
    """
    calendar = checkpoint(
        build_trading_calendar(bars, GAIN_TOTAL, window=max_window_length(scenarios))
    )
    signals = calendar.selectExpr("next_date AS trade_date", "recency")
    date_buckets = (
        join_scenario_windows(signals, scenarios)
        .groupBy("trade_date")
        .agg(F.expr("min(trading_window) - 1 AS recency"))
    )
    measures = ("positions", "unit_amount", "unit_value", "unit_unfilled")
    bucket_totals = (
        join_calendar(
            symbol_trades(bars, calendar, trade_on="next"), date_buckets, "recency"
        )
        .groupBy("symbol", "recency")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )
    return (
        join_scenario_windows(bucket_totals, scenarios)
        .groupBy("scenario_id", "symbol")
        .agg(
            F.expr("sum(positions) AS positions"),
            F.expr("sum(daily_limit * unit_amount) AS invested"),
            F.expr("sum(daily_limit * unit_value) AS gross_value"),
            F.expr("sum(daily_limit * unit_unfilled) AS unfilled_amount"),
        )
    )


def sector_year_rollup(
    bars: DataFrame, listings: DataFrame, daily_limit: float
) -> DataFrame:
    """Aggregate the full trade history by sector and year, with subtotals for each and a grand total."""
    by_symbol = (
        symbol_trades(bars, build_trading_calendar(bars, GAIN_TOTAL), trade_on="next")
        .groupBy("symbol", F.expr("year(trade_date) AS trade_year"))
        .agg(
            F.expr("sum(positions) AS positions"),
            F.expr("sum(unit_amount) AS unit_amount"),
            F.expr("sum(unit_value) AS unit_value"),
        )
    )
    return (
        by_symbol.join(listings.select("symbol", "sector"), "symbol", "left")
        .cube("sector", "trade_year")
        .agg(
            F.expr(
                "array('sector_year', 'sector', 'year', 'total')[int(grouping_id())] AS grain"
            ),
            F.sum("positions").alias("positions"),
            (F.sum("unit_amount") * daily_limit).alias("invested"),
            (F.sum("unit_value") * daily_limit).alias("gross_value"),
        )
        .select("grain", "sector", "trade_year", "positions", "invested", "gross_value")
    )


def window_length_sweep(bars: DataFrame, daily_limit: float) -> DataFrame:
    """Compute the backtest for every window length, using running sums over the ledger in reverse date order."""
    newer_dates_window = (
        "(ORDER BY recency ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sweep = unit_ledger(bars, trade_on="next").selectExpr(
        "recency + 1 AS trading_window",
        "trade_date AS period_start",
        f"count_if(positions > 0) OVER {newer_dates_window} AS active_days",
        f"coalesce(sum(unit_value) OVER {newer_dates_window}, 0) AS unit_value",
    )
    return sweep.withColumns(
        {
            "invested": F.col("active_days") * float(daily_limit),
            "gross_value": F.col("unit_value") * daily_limit,
        }
    ).drop("unit_value")


def rolling_comparison(bars: DataFrame, daily_limit: float, window: int) -> DataFrame:
    """Compute the backtest result and equal-weight percentiles over a rolling window ending on each date."""
    rolling_window = (
        f"(ORDER BY trade_date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)"
    )
    periods = unit_ledger(bars, trade_on="next").selectExpr(
        "trade_date AS period_end",
        f"lag(trade_date, {window - 1}) OVER (ORDER BY trade_date) AS period_start",
        f"collect_list(struct(positions, unit_value, mean_factor)) OVER {rolling_window} AS days",
    )
    # Skip trades on the period's first date, because their signal precedes the period.
    traded_days = f"slice(days, 2, {window - 1})"
    unit_value = F.expr(
        f"aggregate({traded_days}, 0D, (total, day) -> total + day.unit_value)"
    )
    return (
        periods.filter("period_start IS NOT NULL")
        .withColumn(
            "invested",
            F.expr(f"size(filter({traded_days}, day -> day.positions > 0))")
            * float(daily_limit),
        )
        .withColumn(
            "equal_values",
            F.expr("sort_array(transform(days, day -> invested * day.mean_factor))"),
        )
        .select(
            "period_end",
            "period_start",
            "invested",
            (unit_value * daily_limit).alias("gross_value"),
            *(
                sorted_percentile("equal_values", level).alias(
                    percentile_column_name(level)
                )
                for level in REPORT_LEVELS
            ),
        )
    )
