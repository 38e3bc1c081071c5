"""Market regime detection (calm or turbulent) and a benchmark resampled from the current regime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.draws import DEFAULT_SEED
from marketframe.functions.percentiles import percentile_columns
from marketframe.operators.backtest import scenario_calendar
from marketframe.operators.bars import compute_intraday_returns, filter_valid_bars
from marketframe.operators.benchmark import (
    with_bootstrap_weights,
    with_equal_weight_value,
)
from marketframe.operators.calendar import join_calendar

ALL_DATES_WINDOW = (
    "(ORDER BY turbulence ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)

# Hysteresis band: dates within this many standard deviations of the threshold do not change the regime.
UNDECIDED_BAND = 0.25


def market_regimes(bars: DataFrame, smoothing_radius: int = 5) -> DataFrame:
    """Label each date ``calm`` or ``turbulent``, number the phases, and flag the current regime as ``like_present``.

    A date's ``turbulence`` is the mean absolute return of all bars within ``smoothing_radius`` trading
    dates, so a thinly traded date is dominated by its neighbours. The regime threshold is fitted by
    exact 2-means clustering, which picks the split of the sorted dates with the lowest within-cluster
    variance. A date near the threshold keeps the previous date's regime to avoid rapid switching. The
    labels use future data and must not be used as a trading signal.
    """
    smoothing_window = f"(ORDER BY trade_date ROWS BETWEEN {smoothing_radius} PRECEDING AND {smoothing_radius} FOLLOWING)"
    daily_stats = (
        compute_intraday_returns(bars)
        .groupBy("trade_date")
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("avg(move) AS market_move"),
            F.expr("stddev_pop(move) AS dispersion"),
            F.expr("sum(abs(move)) AS total_size"),
        )
        .selectExpr(
            "*",
            f"sum(total_size) OVER {smoothing_window} / sum(bar_count) OVER {smoothing_window} AS turbulence",
        )
        .drop("total_size")
    )
    candidate_splits = daily_stats.selectExpr(
        "*",
        "cume_dist() OVER (ORDER BY turbulence) AS calm_share",
        "avg(turbulence) OVER (ORDER BY turbulence) AS calm_mean",
        f"avg(turbulence) OVER {ALL_DATES_WINDOW} AS mean",
    ).selectExpr(
        "*",
        "try_divide(calm_share * pow(mean - calm_mean, 2), 1 - calm_share) AS variance_explained",
        "calm_mean + try_divide(mean - calm_mean, 1 - calm_share) / 2 AS midpoint",
    )
    margin = (
        f"turbulence - max_by(midpoint, variance_explained) OVER {ALL_DATES_WINDOW}"
    )
    is_near_threshold = f"abs({margin}) < {UNDECIDED_BAND} * stddev_pop(turbulence) OVER {ALL_DATES_WINDOW}"
    classified = candidate_splits.selectExpr(
        "*", f"if({is_near_threshold}, NULL, {margin} > 0) AS is_turbulent"
    )
    labelled = classified.selectExpr(
        *daily_stats.columns,
        "if(last(is_turbulent) IGNORE NULLS OVER (ORDER BY trade_date), 'turbulent', 'calm') AS regime",
    )
    regime_changed = (
        "regime IS DISTINCT FROM lag(regime) OVER (ORDER BY trade_date) AS turns"
    )
    return labelled.selectExpr("*", regime_changed).selectExpr(
        *labelled.columns,
        "int(count_if(turns) OVER (ORDER BY trade_date)) AS phase_no",
        "regime = first(regime) OVER (ORDER BY trade_date DESC) AS like_present",
    )


def regime_benchmark(
    bars: DataFrame, scenarios: DataFrame, *, trade_on: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap each scenario's benchmark using only the dates in its window that match the latest date's regime."""
    scenario_days = with_equal_weight_value(
        scenario_calendar(filter_valid_bars(bars), scenarios, trade_on=trade_on)
    )
    current_regime_days = join_calendar(
        scenario_days, market_regimes(bars).filter("like_present"), "regime"
    )
    return (
        with_bootstrap_weights(current_regime_days, seed)
        .groupBy("scenario_id", "regime")
        .agg(
            F.count("*").alias("regime_days"),
            F.expr("max(capital) AS capital"),
            F.expr("sum(weight) AS draws"),
            *percentile_columns("equal_value", weight="weight"),
        )
    )
