"""Validate models and sketches against brute-force NumPy/pandas references, and forecasts on holdout dates."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from marketframe.models import clusters, factors, forecasts, regimes
from marketframe.models.minimum_variance import RIDGE, minimum_variance_weights
from marketframe.models.regression import fit_linear, fit_logistic
from marketframe.operators import sketches
from marketframe.plans.catalog import get_category_queries
from marketframe.plans.estimates import queries
from marketframe.sources.tables import read_table
from tests.building import (
    make_bar_rows,
    make_dataframe,
    reference_bootstrap_weight,
    scenarios,
)
from tests.comparing import assert_same_table

TRAIN_CUTOFF_DATE = date.fromisoformat(queries.TRAIN_BEFORE)
START_DATE = date(2022, 1, 1)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def local(df):
    return df.toArrow().to_pandas()


def load_returns_matrix(data_dir):
    """Return a date-by-symbol matrix of clipped open-to-close returns, with NaN for missing values."""
    bars = pd.read_parquet(f"{data_dir}/daily_bars.parquet")
    prices = bars[["open_price", "close_price"]]
    bars = bars[(np.isfinite(prices) & (prices > 0)).all(axis=1)]
    bars = bars.sort_values("bar_id").drop_duplicates(
        ["symbol", "trade_date"], keep="last"
    )
    bars = bars.assign(move=(bars.close_price / bars.open_price - 1).clip(-0.2, 0.2))
    return bars.pivot(index="trade_date", columns="symbol", values="move")


def iter_portfolio_returns(data_dir):
    returns = load_returns_matrix(data_dir)
    for row in (
        pd.read_parquet(f"{data_dir}/portfolios.parquet")
        .dropna(subset="symbols")
        .itertuples()
    ):
        in_period = (returns.index > row.start_date) & (returns.index < row.end_date)
        yield row.portfolio_id, returns.loc[
            in_period, returns.columns.isin(row.symbols)
        ]


def load_valid_bars(data_dir):
    bars = pd.read_parquet(f"{data_dir}/daily_bars.parquet")
    return bars[
        np.isfinite(bars.adj_close)
        & np.isfinite(bars.open_price)
        & (bars.open_price > 0)
    ]


def create_bars_from_returns(spark, returns):
    """Build daily bars from a returns matrix with symbols as rows and consecutive days as columns."""
    prices = [
        (
            START_DATE + timedelta(day_offset),
            f"S{symbol_index:03d}",
            100.0,
            100 * (1 + daily_return),
        )
        for (symbol_index, day_offset), daily_return in np.ndenumerate(returns)
    ]
    return make_dataframe(spark, "daily_bars", make_bar_rows(prices))


def assert_first_principal_component(result, returns):
    _, singular_values, components = np.linalg.svd(
        returns - returns.mean(axis=0), full_matrices=False
    )
    result = result.sort_values("symbol")
    assert (
        np.linalg.norm(result.loading - components[0] * np.sign(components[0].sum()))
        < 1e-3
    )
    assert result.explained_share.to_numpy() == approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_factor_loadings_match_first_principal_component(spark, data_dir):
    returns = (
        load_returns_matrix(data_dir)
        .dropna(axis=1, thresh=60)
        .dropna(how="all")
        .fillna(0)
    )
    assert_first_principal_component(
        local(queries.market_factor_loadings(spark, data_dir)), returns.to_numpy()
    )


def test_factor_loadings_converge_without_a_dominant_factor(spark):
    noise = np.random.default_rng(1).normal(0, 0.02, (150, 140))
    assert_first_principal_component(
        local(factors.market_factor_loadings(create_bars_from_returns(spark, noise))),
        noise.T,
    )


def test_constant_returns_yield_no_factor_and_one_cluster(spark):
    bars = create_bars_from_returns(spark, np.full((3, 70), 0.013))
    assert factors.market_factor_loadings(bars).count() == 0
    assert [
        row.cluster_id for row in clusters.symbol_risk_clusters(bars).collect()
    ] == [0, 0, 0]


def assert_minimum_variance(rows, returns):
    """Assert that the portfolio weights minimize variance.

    Marginal risks give a lower bound on the optimum, so no reference solver is needed.
    """
    covariance = np.atleast_2d(
        np.cov(returns, rowvar=False, bias=True)
    ) + RIDGE * np.eye(returns.shape[1])
    weights = rows.sort_values("symbol").weight.to_numpy()
    variance = weights @ covariance @ weights
    assert weights.min() >= 0
    assert weights.sum() == approx(1)
    assert (covariance @ weights).min() >= variance * (1 - 1e-4)
    assert rows.least_risk.to_numpy() == approx(math.sqrt(variance))
    assert rows.equal_risk.to_numpy() == approx(math.sqrt(covariance.mean()))


def test_minimum_variance_weights_are_optimal(spark, data_dir):
    result = local(queries.minimum_variance_weights(spark, data_dir))
    for portfolio_id, returns in iter_portfolio_returns(data_dir):
        returns = returns.dropna(axis=1, thresh=60).dropna(how="all").fillna(0)
        rows = result[result.portfolio_id == portfolio_id]
        assert sorted(rows.symbol) == list(returns.columns)
        if len(rows):
            assert_minimum_variance(rows, returns.to_numpy())


@pytest.mark.parametrize("market_risk", [0.02, 0.0])
def test_weights_are_optimal_for_portfolios_too_large_for_one_task(spark, market_risk):
    rng = np.random.default_rng(2)
    returns = rng.uniform(0.3, 2, (300, 1)) * rng.normal(
        0, market_risk, 80
    ) + rng.normal(0, 0.01, (300, 80))
    period = dict(start_date=date(2000, 1, 1), end_date=date(2030, 1, 1))
    rows = [
        dict(
            portfolio_id=size,
            symbols=[f"S{index:03d}" for index in range(size)],
            **period,
        )
        for size in (5, 30, 300)
    ]
    result = local(
        minimum_variance_weights(
            make_dataframe(spark, "portfolios", rows),
            create_bars_from_returns(spark, returns),
            members_per_task=20,
        )
    )
    for size in (5, 30, 300):
        assert_minimum_variance(result[result.portfolio_id == size], returns[:size].T)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assign_nearest_centroids(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def test_cluster_inertia_is_comparable_to_exhaustive_initialization(spark, data_dir):
    returns = load_returns_matrix(data_dir).dropna(axis=1, thresh=60)
    result = local(queries.symbol_risk_clusters(spark, data_dir)).sort_values("symbol")
    features = np.column_stack([1 + returns.mean(), returns.std(ddof=0)])
    assert result[["mean_factor", "volatility"]].to_numpy() == approx(features)

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.cluster_id.to_numpy()
    best_inertia = min(
        compute_inertia(points, assign_nearest_centroids(points, np.array(centroids)))
        for centroids in combinations(points, 4)
    )
    assert compute_inertia(points, labels) <= 1.05 * best_inertia
    assert list(
        assign_nearest_centroids(
            points,
            np.array([points[labels == label].mean(axis=0) for label in range(4)]),
        )
    ) == list(labels)

    repartitioned_result = clusters.symbol_risk_clusters(
        read_table(spark, data_dir, "daily_bars").repartition(7)
    )
    assert list(local(repartitioned_result).sort_values("symbol").cluster_id) == list(
        labels
    )


def test_regressions_recover_known_coefficients(spark):
    df = spark.range(20_000).selectExpr(
        "id % 200 / 50 - 2 AS x", "(id div 200 + 0.5) / 100 AS chance"
    )
    df = df.selectExpr(
        "x",
        "x AS same",
        "3 * x - 1 AS y",
        "double(chance < 1 / (1 + exp(0.5 - x))) AS hit",
    )
    fitted = local(
        df.withColumns(
            {
                "line": fit_linear(df, ["x", "same"], "y"),
                "curve": fit_logistic(df, ["x"], "hit"),
            }
        )
    )
    assert (fitted.line - fitted.y).abs().max() < 1e-9
    assert (fitted.curve - 1 / (1 + np.exp(0.5 - fitted.x))).abs().max() < 0.002


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def load_holdout_bars(data_dir):
    returns = load_returns_matrix(data_dir).stack().rename("move").reset_index()
    returns["previous"] = returns.groupby("symbol").move.shift()
    return returns[returns.trade_date >= TRAIN_CUTOFF_DATE].dropna()


def test_gain_model_matches_momentum_auc_and_is_calibrated(spark, medium_dir):
    result = local(queries.next_day_gain_model(spark, medium_dir)).merge(
        load_holdout_bars(medium_dir), how="outer"
    )
    assert list(result.gained) == list(result.move > 0)
    assert result.probability.between(0, 1).all()
    assert (
        compute_roc_auc(result.probability, result.gained)
        > compute_roc_auc(result.previous, result.gained) - 0.01
    )
    assert ((result.probability - result.gained) ** 2).mean() < 0.25


def test_volatility_forecast_beats_constant_baseline(spark, data_dir):
    result = local(queries.volatility_forecast(spark, data_dir)).merge(
        load_holdout_bars(data_dir), how="outer"
    )
    returns = load_returns_matrix(data_dir)
    baseline = returns[returns.index < TRAIN_CUTOFF_DATE].stack().abs().mean()
    assert list(result.move_size) == list(result.move.abs())
    assert (result.forecast >= 0).all()
    assert ((result.forecast - result.move_size) ** 2).mean() < 0.9 * (
        (baseline - result.move_size) ** 2
    ).mean()


def test_loss_threshold_breach_rate_is_near_five_percent(spark, medium_dir):
    portfolio_returns = [
        returns.mean(axis=1).dropna()
        for _, returns in iter_portfolio_returns(medium_dir)
    ]
    baseline = np.quantile(
        np.concatenate(
            [
                returns[returns.index < TRAIN_CUTOFF_DATE]
                for returns in portfolio_returns
            ]
        ),
        0.05,
    )
    holdout_returns = np.concatenate(
        [
            returns[60:][returns.index[60:] >= TRAIN_CUTOFF_DATE]
            for returns in portfolio_returns
        ]
    )
    result = local(queries.loss_quantile_model(spark, medium_dir))

    def compute_pinball_loss(threshold):
        return np.maximum(
            0.05 * (result.portfolio_move - threshold),
            0.95 * (threshold - result.portfolio_move),
        ).mean()

    assert np.sort(result.portfolio_move) == approx(np.sort(holdout_returns))
    assert 0.035 < (result.portfolio_move < result.threshold).mean() < 0.065
    assert result.threshold.corr(result.portfolio_move.abs()) < 0
    assert compute_pinball_loss(result.threshold) < compute_pinball_loss(baseline)


@pytest.mark.parametrize(
    "model", ["next_day_gain_model", "volatility_forecast", "loss_quantile_model"]
)
def test_forecast_has_no_lookahead_bias(spark, awkward_dir, model):
    bars = read_table(spark, awkward_dir, "daily_bars")
    change_date = date(2023, 6, 6)
    extra_args = (
        [read_table(spark, awkward_dir, "portfolios")]
        if model == "loss_quantile_model"
        else []
    )
    perturbed_bars = bars.withColumn(
        "close_price",
        F.expr(f"close_price * if(trade_date >= '{change_date}', 1.1, 1)"),
    )

    def forecast_through_change_date(input_bars):
        result = getattr(forecasts, model)(
            *extra_args, input_bars, TRAIN_CUTOFF_DATE
        ).where(F.col("trade_date") <= change_date)
        return result.drop("gained", "move_size", "portfolio_move").toArrow()

    original = forecast_through_change_date(bars)
    assert original.num_rows > 0
    assert np.isfinite(original.columns[-1].to_numpy()).all()
    assert_same_table(forecast_through_change_date(perturbed_bars), original)


def test_synthetic_regimes_are_detected_and_benchmark_samples_current_regime(spark):
    is_turbulent = np.repeat([False, True, False, True], [80, 40, 80, 50])
    bars = create_bars_from_returns(
        spark,
        np.random.default_rng(3).normal(
            0, np.where(is_turbulent, 0.03, 0.01), (20, 250)
        ),
    )
    result = local(regimes.market_regimes(bars)).sort_values("trade_date")
    assert ((result.regime == "turbulent") == is_turbulent).mean() > 0.96
    assert result.phase_no.max() == 4
    assert list(result.like_present) == list(result.regime == "turbulent")

    row = regimes.regime_benchmark(
        bars, scenarios(spark, whole=(1, 250)), trade_on="next"
    ).first()
    current_regime_rows = result[result.like_present]
    bootstrap_sample = np.repeat(
        row.capital * (1 + current_regime_rows.market_move),
        [
            reference_bootstrap_weight(42, 0, day)
            for day in current_regime_rows.trade_date
        ],
    )
    assert (row.regime, row.regime_days, row.draws) == (
        "turbulent",
        len(current_regime_rows),
        len(bootstrap_sample),
    )
    assert row[-4:] == approx(np.percentile(bootstrap_sample, [99, 75, 50, 25]))


def test_every_date_is_assigned_a_regime(spark, awkward_dir):
    result = local(queries.market_regimes(spark, awkward_dir)).sort_values("trade_date")
    returns = load_returns_matrix(awkward_dir)
    assert list(result.bar_count) == list(returns.count(axis=1))
    assert result.market_move.to_numpy() == approx(returns.mean(axis=1).to_numpy())
    assert result.notna().all(axis=None)
    full_period_row = (
        queries.regime_benchmark(spark, awkward_dir)
        .where("scenario_id = 'all'")
        .first()
    )
    assert full_period_row.regime_days == result.like_present.sum()


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    bars = load_valid_bars(data_dir)
    years = pd.to_datetime(bars.trade_date).dt.year
    rows = queries.approx_factor_percentiles(spark, data_dir).collect()
    assert len(rows) == 5 * (years.nunique() + 1)
    for row in rows:
        group = bars if row.trade_year is None else bars[years == row.trade_year]
        sorted_factors = np.sort(group.adj_close / group.open_price)
        quantile = row.percent_level / 100
        rank_bounds = (
            math.floor((quantile - 0.001) * len(sorted_factors)),
            math.ceil((quantile + 0.001) * len(sorted_factors)) + 1,
        )
        low, high = sorted_factors[np.clip(rank_bounds, 1, len(sorted_factors)) - 1]
        assert row.bar_count == len(sorted_factors)
        assert low <= row.factor <= high


def test_distinct_gainer_count_is_exact_at_low_cardinality(spark, data_dir):
    gainers = load_valid_bars(data_dir).query("adj_close > open_price")
    expected = {("total", None): (len(gainers), gainers.symbol.nunique())}
    for grain, start in (("month", dict(day=1)), ("year", dict(month=1, day=1))):
        for period, group in gainers.groupby(
            [day.replace(**start) for day in gainers.trade_date]
        ):
            expected[grain, period] = (len(group), group.symbol.nunique())
    assert {
        row[:2]: row[2:]
        for row in queries.approx_distinct_gainers(spark, data_dir).collect()
    } == expected


def test_distinct_gainer_estimate_ignores_duplicates_at_high_cardinality(spark):
    bars = spark.range(120_000).selectExpr(
        "string(id) AS symbol",
        "DATE '2020-01-01' + int(id % 60) AS trade_date",
        "1D AS open_price",
        "2D AS adj_close",
    )
    estimates, estimates_with_duplicates = (
        {
            row[:2]: row.gainer_symbols
            for row in sketches.approx_distinct_gainers(df).collect()
        }
        for df in (bars, bars.union(bars).repartition(3))
    )
    assert estimates["total", None] == approx(120_000, rel=0.03)
    assert estimates == estimates_with_duplicates


def test_heavy_hitters_are_detected_in_long_tail_distribution(spark):
    symbol_expr = "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 99 = 1 THEN '' WHEN id % 210 = 2 THEN 'WARM' ELSE string(id) END"
    rows = sketches.approx_heavy_symbols(
        spark.range(300_000).selectExpr(f"{symbol_expr} AS symbol")
    ).collect()
    assert {row.symbol: row.estimated_rows for row in rows} == approx(
        {"HOT": 100_000, "": 3031}, abs=750
    )
    assert {row.total_rows for row in rows} == {300_000}


def test_feed_heavy_hitters_are_within_frequency_bounds(spark, data_dir):
    frequencies = pd.read_parquet(f"{data_dir}/feed_lines.parquet").symbol.value_counts(
        normalize=True
    )
    heavy_hitters = {
        row.symbol for row in queries.approx_heavy_symbols(spark, data_dir).collect()
    }
    assert (
        set(frequencies.index[frequencies >= 0.01])
        <= heavy_hitters
        <= set(frequencies.index[frequencies >= 0.005])
    )


@pytest.mark.parametrize("name", get_category_queries("estimates"))
def test_estimate_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
