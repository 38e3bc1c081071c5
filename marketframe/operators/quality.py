"""Data quality checks for the assumptions the backtest makes about its bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.prices import all_finite, all_positive
from marketframe.operators.bars import (
    SYMBOL_WINDOW_SPEC,
    TRADED_PRICES,
    deduplicate_bars,
    filter_valid_bars,
)
from marketframe.operators.calendar import join_calendar, build_trading_calendar
from marketframe.operators.partitioning import lookup_join
from marketframe.sources.scratch import checkpoint


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule, with ``bar_id``, ``rule_name``, ``symbol`` and ``trade_date``."""

    def is_out_of_range(price_column: str) -> Column:
        return F.expr(f"{price_column} NOT BETWEEN low_price AND high_price")

    row_rules = {
        "bad_open": ~all_positive("open_price"),
        "bad_adj_close": ~all_positive("adj_close"),
        "bad_range": ~all_positive("high_price", "low_price", "close_price")
        | is_out_of_range("close_price")
        | (all_positive("open_price") & is_out_of_range("open_price")),
        "weekend": F.expr("weekday(trade_date) >= 5"),
    }
    duplicate_rules = {
        "repeated": F.lit(True),
        "conflicting": F.expr(
            "NOT (open_price <=> last_open AND adj_close <=> last_adj_close)"
        ),
    }
    latest_duplicates = (
        bars.groupBy("symbol", "trade_date")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("max(bar_id) AS last_id"),
            F.expr("max_by(open_price, bar_id) AS last_open"),
            F.expr("max_by(adj_close, bar_id) AS last_adj_close"),
        )
        .filter("copies > 1")
    )
    superseded = lookup_join(bars, latest_duplicates, ["symbol", "trade_date"]).filter(
        "bar_id < last_id"
    )
    return _find_rule_violations(bars, row_rules).unionByName(
        _find_rule_violations(superseded, duplicate_rules)
    )


def find_missing_bar_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing trading dates between consecutive bars of each symbol.

    Gaps are detected as jumps in calendar rank from one bar to the next, which avoids a cross join
    of all symbols and dates.
    """
    valid_bars = filter_valid_bars(bars)
    ranked_bars = join_calendar(
        deduplicate_bars(valid_bars, ["open_price"]),
        build_trading_calendar(valid_bars),
        "recency",
        "previous_date",
        "next_date",
    )
    return ranked_bars.selectExpr(
        "symbol",
        "next_date AS gap_start",
        f"lead(previous_date) OVER ({SYMBOL_WINDOW_SPEC}) AS gap_end",
        f"recency - lead(recency) OVER ({SYMBOL_WINDOW_SPEC}) - 1 AS missing_dates",
        f"lead(trade_date) OVER ({SYMBOL_WINDOW_SPEC}) AS resumed_on",
    ).filter("missing_dates > 0")


def compute_universe_coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize each listed or quoted symbol's bar dates and classify it as unlisted, missing, stale or current."""
    # Encode each symbol's dates as 64-day bitmaps to get an exact distinct count while shuffling one row per bitmap.
    bitmap_stats = (
        bars.selectExpr("symbol", "trade_date", "unix_date(trade_date) AS day")
        .groupBy("symbol", F.expr("shiftright(day, 6)"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, day & 63))) AS days"),
            F.expr("min(trade_date) AS first_date"),
            F.expr("max(trade_date) AS last_date"),
        )
    )
    date_ranges = checkpoint(
        bitmap_stats.groupBy("symbol").agg(
            F.expr("sum(days) AS bar_dates"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )
    coverage = (
        F.when(F.expr("listed IS NULL"), "unlisted")
        .when(F.expr("last_date IS NULL"), "missing")
        .when(
            F.col("last_date") < date_ranges.agg(F.max("last_date")).scalar(), "stale"
        )
        .otherwise("current")
    )
    return date_ranges.join(
        listings.selectExpr("symbol", "true AS listed"), "symbol", "full"
    ).select(
        "symbol",
        F.expr("coalesce(bar_dates, 0) AS bar_dates"),
        "first_date",
        "last_date",
        coverage.alias("coverage"),
    )


def restate_adjusted_prices(bars: DataFrame) -> DataFrame:
    """Back-adjust each open price for all later dividends and splits, and compare with the vendor's adjustment."""
    split = F.when(
        all_positive("split_coefficient"), F.col("split_coefficient")
    ).otherwise(1.0)
    dividend = F.when(
        all_positive("dividend_amount"), F.col("dividend_amount")
    ).otherwise(0.0)
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_factor = F.product(split * (1 + dividend / F.col("close_price"))).over(
        later_bars_window
    )
    vendor_ratio = F.expr("try_divide(adj_close, close_price * adjustment)")
    return (
        deduplicate_bars(
            bars, TRADED_PRICES, ["adj_close", "dividend_amount", "split_coefficient"]
        )
        .withColumn("adjustment", F.pow(F.coalesce(cumulative_factor, F.lit(1.0)), -1))
        .select(
            F.expr("symbol"),
            F.expr("trade_date"),
            F.expr("adjustment"),
            F.expr("open_price * adjustment AS adj_open"),
            F.when(all_finite("adj_close"), vendor_ratio).alias("vendor_ratio"),
        )
    )


def _find_rule_violations(bars: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    rule_results = bars.select(
        "bar_id", F.explode(violations).alias("rule_name"), "symbol", "trade_date"
    )
    return rule_results.filter("rule_name IS NOT NULL")
