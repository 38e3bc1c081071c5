"""Aggregation of daily bars into longer calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.prices import all_positive
from marketframe.operators.bars import deduplicate_bars

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def aggregate_period_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Return one bar per symbol, grain and calendar period, split-adjusted to the period's last bar.

    A split within a period appears in ``split_ratio`` rather than as a price drop. All grains share one shuffle.
    """

    def get_positive_or_default(name: str, default: float) -> Column:
        return F.when(all_positive(name), F.col(name)).otherwise(default)

    period_key = ["symbol", "grain", "period_start"]
    stack_args = (
        column
        for grain in grains
        for column in (F.lit(grain), F.trunc("trade_date", grain))
    )
    daily_bars = deduplicate_bars(
        bars, OHLC_COLUMNS, ["volume", "dividend_amount", "split_coefficient"]
    )
    later_bars_window = (
        Window.partitionBy(*period_key)
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_ratio = F.product(get_positive_or_default("split_coefficient", 1.0))
    return (
        daily_bars.select(
            "*", F.stack(F.lit(len(grains)), *stack_args).alias("grain", "period_start")
        )
        .withColumn(
            "shares", F.coalesce(split_ratio.over(later_bars_window), F.lit(1.0))
        )
        .groupBy(*period_key)
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("min_by(open_price / shares, trade_date) AS open_price"),
            F.expr("max(high_price / shares) AS high_price"),
            F.expr("min(low_price / shares) AS low_price"),
            F.expr("max_by(close_price, trade_date) AS close_price"),
            F.sum(get_positive_or_default("volume", 0.0) * F.col("shares")).alias(
                "volume"
            ),
            F.sum(
                get_positive_or_default("dividend_amount", 0.0) / F.col("shares")
            ).alias("dividends"),
            split_ratio.alias("split_ratio"),
        )
    )
