"""Monte Carlo benchmark: invest the backtest's total capital equally across the bars of a random date.

Resampling is done by date so that each day's bars stay together. The benchmark invests all capital
on a single day while the backtest spreads it over many, so their risk profiles differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.draws import DEFAULT_SEED, poisson_weight
from marketframe.functions.percentiles import REPORT_LEVELS, percentile_columns
from marketframe.operators.backtest import (
    capital_columns,
    result_columns,
    scenario_calendar,
    scenario_ledger,
)
from marketframe.operators.calendar import period_bound_aggregates


def compute_equal_weight_value(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str
) -> DataFrame:
    """Compute the value of an equal-weight allocation across all bars, including losers, per scenario and date."""
    daily_values = with_equal_weight_value(
        scenario_calendar(bars, scenarios, trade_on=trade_on)
    )
    return daily_values.selectExpr(
        "scenario_id",
        "trade_date",
        "capital",
        "bar_count",
        "equal_value AS gross_value",
    )


def compute_value_percentiles(
    trials: DataFrame, levels: Sequence[int] = REPORT_LEVELS, weight: str = "1"
) -> DataFrame:
    """Compute exact percentiles of ``gross_value`` per scenario. Higher levels correspond to better outcomes."""
    return trials.groupBy("scenario_id").agg(
        *percentile_columns("gross_value", levels, weight)
    )


def bootstrap_benchmark(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each scenario's ``capital``, number of ``draws`` and four percentiles of the resampled values."""
    daily_values = with_equal_weight_value(
        scenario_calendar(bars, scenarios, trade_on=trade_on)
    )
    return (
        with_bootstrap_weights(daily_values, seed)
        .groupBy("scenario_id")
        .agg(
            F.expr("max(capital) AS capital"),
            F.expr("sum(weight) AS draws"),
            *percentile_columns("equal_value", weight="weight"),
        )
    )


def compare_strategies(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the greedy backtest with the benchmark for each scenario, using the same window and capital."""
    daily_values = with_equal_weight_value(
        scenario_ledger(bars, scenarios, trade_on=trade_on)
    )
    return (
        with_bootstrap_weights(daily_values, seed)
        .groupBy("scenario_id")
        .agg(
            *period_bound_aggregates(),
            *capital_columns(),
            *result_columns(),
            *percentile_columns("equal_value", weight="weight"),
        )
        .drop("active_days", "unfilled_amount")
    )


def with_equal_weight_value(scenario_days: DataFrame) -> DataFrame:
    """Add the scenario's total ``capital`` and its equal-weight value on each date as ``equal_value``."""
    with_capital = scenario_days.selectExpr(
        "*", "daily_limit * count_if(active) OVER (PARTITION BY scenario_id) AS capital"
    )
    return with_capital.selectExpr("*", "capital * mean_factor AS equal_value")


def with_bootstrap_weights(df: DataFrame, seed: int) -> DataFrame:
    """Add a Poisson bootstrap ``weight`` per date. All scenarios and portfolios share the same weights."""
    return df.withColumn("weight", poisson_weight(seed, F.lit(0), "trade_date"))
