"""Next-day forecasts from historical returns.

Every feature uses a window that ends on the previous row, and models are fitted only on dates before
``train_before``. This prevents look-ahead bias: no price on or after a row's date affects its forecast.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_date
from marketframe.models.regression import fit_linear, fit_logistic
from marketframe.operators.bars import SYMBOL_WINDOW_SPEC, compute_intraday_returns
from marketframe.operators.holdings import (
    PORTFOLIO_WINDOW_SPEC,
    compute_portfolio_means,
)
from marketframe.sources.scratch import materialize

# Floor on volatility to avoid division by zero.
MIN_VOLATILITY = 1e-4


def next_day_gain_model(bars: DataFrame, train_before: date | str) -> DataFrame:
    """Predict the ``probability`` that a symbol closes above its open, using logistic regression on past returns."""
    prev_return = f"lag(move) OVER ({SYMBOL_WINDOW_SPEC})"
    mean_abs_return = f"avg(abs(move)) OVER ({SYMBOL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    features = {
        "last_percent": f"100 * {prev_return}",
        "last_surprise": f"tanh({prev_return} / (3 * greatest({mean_abs_return}, {MIN_VOLATILITY})))",
    }
    examples = _build_examples(
        compute_intraday_returns(bars).selectExpr("*", "double(move > 0) AS label"),
        features,
    )
    train, test = _split(examples, train_before)
    probability = fit_logistic(train, list(features), "label")
    return test.select(
        "symbol",
        "trade_date",
        F.expr("label = 1 AS gained"),
        probability.alias("probability"),
    )


def volatility_forecast(bars: DataFrame, train_before: date | str) -> DataFrame:
    """Forecast the absolute return by linear regression on its weekly, monthly, quarterly and expanding means."""
    abs_returns = _with_running_total(
        compute_intraday_returns(bars).selectExpr("*", "abs(move) AS label"),
        "label",
        SYMBOL_WINDOW_SPEC,
    )
    features = {
        f"size_{days}": _trailing_mean_sql(days, SYMBOL_WINDOW_SPEC)
        for days in (5, 20, 60)
    }
    features["size_ever"] = "try_divide(total_before, rows_before)"
    train, test = _split(_build_examples(abs_returns, features), train_before)
    forecast = F.greatest(fit_linear(train, list(features), "label"), F.lit(0.0))
    return test.select(
        "symbol", "trade_date", F.expr("label AS move_size"), forecast.alias("forecast")
    )


def loss_quantile_model(
    portfolios: DataFrame,
    bars: DataFrame,
    train_before: date | str,
    quantile: float = 0.05,
    min_periods: int = 60,
) -> DataFrame:
    """Forecast the ``threshold`` that a portfolio's daily return falls below with probability ``quantile``.

    Uses filtered historical simulation: returns are standardised by each portfolio's recent volatility,
    and their quantile is estimated across all portfolios, then rescaled by the current volatility.
    """
    returns = compute_portfolio_means(
        portfolios, compute_intraday_returns(bars), "move"
    )
    variance = " + ".join(
        _trailing_mean_sql(days, PORTFOLIO_WINDOW_SPEC) for days in (10, 20, 60)
    )
    daily_stats = materialize(
        _with_running_total(returns, "move * move", PORTFOLIO_WINDOW_SPEC)
        .selectExpr(
            "*", f"greatest(sqrt(({variance}) / 3), {MIN_VOLATILITY}) AS volatility"
        )
        .filter(F.col("rows_before") >= min_periods)
        .select("portfolio_id", "trade_date", "move", "volatility")
    )
    train, test = _split(daily_stats, train_before)
    # Rounding to a fixed grid bounds the exact percentile's histogram size; the result is independent of row order.
    binned_return = "rint(200 * greatest(-50, least(50, move / volatility))) / 200"
    fitted_quantile = train.agg(F.percentile(F.expr(binned_return), quantile)).scalar()
    threshold = F.coalesce(
        fitted_quantile, F.lit(NormalDist().inv_cdf(quantile))
    ) * F.col("volatility")
    return test.select(
        "portfolio_id",
        "trade_date",
        F.expr("move AS portfolio_move"),
        threshold.alias("threshold"),
    )


def _with_running_total(df: DataFrame, value: str, window_spec: str) -> DataFrame:
    """Add ``total_before`` and ``rows_before``, so that a trailing mean of any length needs only one subtraction."""
    preceding_window = (
        f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return df.selectExpr(
        "*",
        f"coalesce(sum({value}) OVER {preceding_window}, 0) AS total_before",
        f"count(*) OVER {preceding_window} AS rows_before",
    )


def _trailing_mean_sql(days: int, window_spec: str) -> str:
    return f"try_divide(total_before - lag(total_before, {days}, 0D) OVER ({window_spec}), least(rows_before, {days}))"


def _build_examples(returns: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Return the ``label`` and features for every bar except each symbol's first."""
    examples = returns.selectExpr(
        "symbol",
        "trade_date",
        "label",
        f"row_number() OVER ({SYMBOL_WINDOW_SPEC}) > 1 AS has_past",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    return materialize(examples.filter("has_past").drop("has_past"))


def _split(rows: DataFrame, train_before: date | str) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("trade_date") < F.lit(parse_date(train_before))
    return rows.filter(is_training), rows.filter(~is_training)
