"""Cross-sectional analyses over all symbols on each trading date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import TRADED_FACTOR
from marketframe.operators.bars import (
    SIGNAL_PRICES,
    TRADED_PRICES,
    filter_gainers,
    deduplicate_bars,
    with_next_bar,
)
from marketframe.operators.calendar import join_calendar
from marketframe.operators.ranking import with_running_totals
from marketframe.sources.scratch import materialize


def build_daily_cross_section(bars: DataFrame) -> DataFrame:
    """Collect each date's bars into one array, sorted by symbol and prices. No built-in analysis needs this format.

    Spark's 2 GB row size limit allows about thirty million bars per date.
    """
    return (
        bars.groupBy("trade_date")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(symbol, open_price, adj_close))) AS bars"
            )
        )
        .selectExpr(
            "trade_date",
            "bigint(size(bars)) AS bar_count",
            "bigint(size(array_distinct(bars.symbol))) AS symbol_count",
            "bars",
        )
    )


def momentum_quintiles(bars: DataFrame) -> DataFrame:
    """Rank each date's bars into quintiles by intraday return and aggregate next-day results by year and quintile."""
    factors = with_next_bar(bars, TRADED_PRICES, TRADED_FACTOR).selectExpr(
        "trade_date", "bar_id", f"{TRADED_FACTOR} AS factor", "next_factor"
    )
    return (
        with_running_totals(materialize(factors), "trade_date", ["factor", "bar_id"])
        .filter("next_factor IS NOT NULL")
        .groupBy(
            F.expr("year(trade_date) AS signal_year"),
            F.expr("int(5 * (running_count - 1) div group_size) + 1 AS quintile"),
        )
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(factor) AS mean_factor"),
            F.expr("avg(next_factor) AS mean_next_factor"),
            F.expr("count_if(next_factor > 1) AS next_gainers"),
        )
    )


def capped_allocation(
    bars: DataFrame, daily_limit: float, cap_multiple: float = 2.0
) -> DataFrame:
    """Allocate each date's budget to its gainers, capping each at ``cap_multiple`` times the equal-weight share.

    Each gainer's weight is ``min(cap, level * change)``. Capping all gainers above a given change yields
    a candidate level: the remaining budget divided by the sum of the uncapped changes. No candidate
    exceeds the true level and one equals it, so the level is their maximum. A single running sum
    therefore replaces iterative redistribution of the excess.
    """
    if cap_multiple < 1:
        raise ValueError("a cap below the equal share cannot use up the budget")
    gainers = materialize(
        filter_gainers(deduplicate_bars(bars, SIGNAL_PRICES)).select(
            "trade_date", "symbol", "change"
        )
    )
    levels = (
        with_running_totals(gainers, "trade_date", ["change", "symbol"], "change")
        .withColumn("cap", cap_multiple / F.col("group_size"))
        .groupBy("trade_date")
        .agg(
            F.expr("max(cap) AS cap"),
            F.expr(
                "max((1 - (group_size - running_count) * cap) / running_sum) AS level"
            ),
        )
    )
    return join_calendar(gainers, levels, "cap", "level").select(
        F.expr("trade_date AS signal_date"),
        "symbol",
        (F.col("cap") * daily_limit).alias("cap"),
        (F.expr("least(cap, level * change)") * daily_limit).alias("amount"),
    )
