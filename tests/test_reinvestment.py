"""Test reinvestment trials against a day-by-day reference simulation of each position."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta

import numpy as np
from pytest import approx

from marketframe.operators import reinvestment
from marketframe.operators.reinvestment import reinvestment_trials
from marketframe.sources import scratch
from tests.building import make_bar_rows, make_dataframe, january, reference_draw

TRIALS, SEED, PATIENCE = 5, 7, 3


def day(offset):
    return january(1) + timedelta(offset)


def simulate_reinvestment(prices, days, symbol, trial):
    """Return a position's growth factor and reinvestment count. ``prices`` is keyed by date, then symbol."""
    growth, reinvestments, holding_prices = 1.0, 0, []
    for today in days:
        if symbol in prices[today]:
            holding_prices.append(prices[today][symbol])
            if (
                holding_prices[-1] <= 0.9 * holding_prices[0]
                or len(holding_prices) - 1 - np.argmax(holding_prices) == PATIENCE
            ):
                growth = growth * holding_prices[-1] / holding_prices[0]
                reinvestments = reinvestments + 1
                symbol = sorted(prices[today])[
                    reference_draw(SEED, trial, symbol, today) % len(prices[today])
                ]
                holding_prices = [prices[today][symbol]]
    return growth * holding_prices[-1] / holding_prices[0], reinvestments


def test_every_stake_ends_where_a_daily_loop_takes_it(spark, everything_hot):
    rng = np.random.default_rng(1)
    listed_days = {"A": 90, "B": 90, "a": 90, "É": 90, "DELISTED": 30}
    prices = {day(offset): {} for offset in range(90)}
    for symbol, num_days in listed_days.items():
        for offset in np.flatnonzero(rng.random(num_days) < 0.8).tolist():
            prices[day(offset)][symbol] = float(rng.integers(17, 22))
    symbols = ["A", "A", None, "DELISTED", "UNKNOWN"]
    periods = [
        (-5, 200),
        (40, 41),
        (50, 20),
        *((start, 2 * start + 3) for start in range(0, 44, 2)),
    ]
    rows = [
        dict(
            portfolio_id=index,
            symbols=symbols,
            fund=600.0,
            start_date=day(start),
            end_date=day(end),
        )
        for index, (start, end) in enumerate(periods)
    ]
    expected = {}
    for row in rows:
        days = [
            today for today in prices if row["start_date"] < today < row["end_date"]
        ]
        if traded_symbols := {
            symbol for today in days for symbol in prices[today] if symbol in symbols
        }:
            outcomes = np.array(
                [
                    [
                        simulate_reinvestment(prices, days, symbol, trial)
                        for symbol in traded_symbols
                    ]
                    for trial in range(TRIALS)
                ]
            )
            values = 600 * outcomes[..., 0].mean(axis=1)
            summary_stats = (
                values.mean(),
                values.min(),
                *np.percentile(values, [99, 75, 50, 25]),
            )
            expected[row["portfolio_id"]] = approx(
                (outcomes[..., 1].sum(), *summary_stats)
            )

    bars = make_bar_rows(
        [
            (today, symbol, 1, price)
            for today in prices
            for symbol, price in prices[today].items()
        ]
    )
    portfolios = make_dataframe(
        spark, "portfolios", [*rows, rows[0] | dict(portfolio_id=-1, fund=0.0)]
    )
    result = reinvestment_trials(
        portfolios,
        make_dataframe(spark, "daily_bars", bars),
        TRIALS,
        SEED,
        patience=PATIENCE,
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


def test_small_batch_sizes_produce_same_results(spark, everything_hot, monkeypatch):
    monkeypatch.setattr(reinvestment, "PRICES_PER_STRETCH", 5 * 17)
    monkeypatch.setattr(reinvestment, "STAKES_PER_BLOCK", 10)
    monkeypatch.setattr(reinvestment, "STAKES_PER_TASK", 25)
    test_every_stake_ends_where_a_daily_loop_takes_it(spark, everything_hot)


def test_unreachable_sales_are_not_materialized(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    # Disable temporary directory cleanup so the size check counts every file written.
    monkeypatch.setattr(
        reinvestment,
        "passing_folder",
        lambda spark: nullcontext(scratch.new_scratch_path(spark, "step")),
        raising=False,
    )
    closes = np.random.default_rng(2).uniform(17, 22, (100, 40))
    bars = make_bar_rows(
        [
            (day(offset), f"S{symbol}", 1, close)
            for (symbol, offset), close in np.ndenumerate(closes)
        ]
    )
    portfolio = dict(
        portfolio_id=1, symbols=["S0"], fund=600.0, start_date=day(-1), end_date=day(40)
    )
    result = reinvestment_trials(
        make_dataframe(spark, "portfolios", [portfolio]),
        make_dataframe(spark, "daily_bars", bars),
        trials=100,
    )
    assert result.first().reinvestments >= 100
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 10 * closes.nbytes
    )
