"""Test the package search against exhaustive single swaps, and the Monte Carlo losses against their model."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from marketframe.models import loss_trials
from marketframe.plans.estimates import queries
from tests.building import make_bar_rows, make_dataframe, january
from tests.comparing import run_duckdb

GROWTH_FACTORS_SQL = """
    SELECT symbol, trade_date, adj_close / open_price AS factor FROM daily_bars
    WHERE isfinite(open_price) AND isfinite(adj_close) AND open_price > 0 AND adj_close > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
"""


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_no_single_swap_improves_best_package(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    factors = (
        run_duckdb(GROWTH_FACTORS_SQL, data_dir)
        .to_pandas()
        .pivot(index="trade_date", columns="symbol", values="factor")
    )
    valid_scenarios = run_duckdb(
        "FROM scenarios WHERE trading_window > 0", data_dir
    ).to_pylist()
    results_by_scenario = {
        row.scenario_id: row
        for row in queries.best_stock_package(spark, data_dir).collect()
    }
    assert len(results_by_scenario) == len(valid_scenarios)
    for scenario in valid_scenarios:
        row = results_by_scenario[scenario["scenario_id"]]
        window = (
            factors.sort_index()
            .tail(scenario["trading_window"])
            .dropna(axis=1, how="all")
            .fillna(0)
        )

        def compute_score(symbols, window=window):
            return np.percentile(window[list(symbols)].mean(axis=1), 25)

        ranked_symbols = sorted(
            window, key=lambda symbol: (-compute_score([symbol]), symbol)
        )
        assert (row.score, row.baseline_score) == approx(
            (compute_score(row.package), compute_score(ranked_symbols[:4]))
        )
        assert row.score >= row.baseline_score and len(set(row.package)) == len(
            ranked_symbols[:4]
        )
        swap_candidates = (
            {*row.package, new} - {old}
            for old in row.package
            for new in set(window) - set(row.package)
        )
        assert all(
            compute_score(symbols) <= row.score + 1e-9 for symbols in swap_candidates
        )


@pytest.mark.parametrize("block_size", [500, 2])
def test_loss_trials_match_multivariate_normal_model(spark, monkeypatch, block_size):
    monkeypatch.setattr(loss_trials, "MEMBERS_PER_BLOCK", block_size)
    rng = np.random.default_rng(3)
    returns = rng.normal(0.001, 0.02, 90) + rng.normal(0, 0.02, (5, 90))
    returns[4], returns[:2, :20] = returns[3], 0
    prices = [
        (january(2) + timedelta(n), f"S{row}", 1, 1 + ret)
        for (row, n), ret in np.ndenumerate(returns)
        if ret
    ]
    portfolio_fields = dict(
        portfolio_id=1,
        fund=1000.0,
        start_date=january(1),
        end_date=january(1) + timedelta(200),
    )
    portfolios = make_dataframe(
        spark,
        "portfolios",
        [dict(symbols=[f"S{row}" for row in range(6)], **portfolio_fields)],
    )
    [row] = loss_trials.monte_carlo_portfolio_loss(
        portfolios, make_dataframe(spark, "daily_bars", make_bar_rows(prices))
    ).collect()

    log_returns = np.log1p(returns)
    samples = rng.multivariate_normal(
        20 * log_returns.mean(axis=1), 20 * np.cov(log_returns, ddof=0), 400_000
    )
    losses = 1000 * (1 - np.exp(samples).mean(axis=1))
    assert row.member_count == 5 and row.mean_loss == approx(
        losses.mean(), abs=0.04 * losses.std()
    )
    assert (losses < row.var_95).mean() == approx(0.95, abs=0.008)
    assert (losses < row.var_99).mean() == approx(0.99, abs=0.004)


def test_loss_trials_are_deterministic_on_edge_case_data(spark, awkward_dir):
    first, second = (
        sorted(queries.monte_carlo_portfolio_loss(spark, awkward_dir).collect())
        for _ in range(2)
    )
    assert first == second != [] and all(row.var_95 <= row.var_99 for row in first)


@pytest.mark.parametrize(
    "query", [queries.best_stock_package, queries.monte_carlo_portfolio_loss]
)
def test_returns_no_rows_without_quotes(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
