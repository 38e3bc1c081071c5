"""Test risk metrics, exit rules and data quality checks against results calculated by hand from their definitions."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from marketframe.operators import (
    attribution,
    correlation,
    cross_section,
    feed,
    periods,
    portfolios,
    quality,
    resampling,
    series,
    variants,
)
from tests.building import (
    make_bar_rows,
    make_dataframe,
    january,
    listings,
    make_panel_rows,
    reference_draw,
    reference_bootstrap_weight,
    scenarios,
    make_vendor_line,
)


def day(offset):
    return january(1) + timedelta(offset)


def create_bars_from_closes(spark, **closes_by_symbol):
    """Create daily bars with an open price of 1, starting at day 0. A close of None skips that day."""
    prices = [
        (day(n), symbol, 1, close)
        for symbol, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
        if close
    ]
    return make_dataframe(spark, "daily_bars", make_bar_rows(prices))


def create_portfolio(spark, symbols, fund=100.0, after=day(-1), before=day(999)):
    row = dict(
        portfolio_id=1, symbols=symbols, fund=fund, start_date=after, end_date=before
    )
    return make_dataframe(spark, "portfolios", [row])


def assert_rows_approx_equal(result, expected):
    assert sorted(map(tuple, result.collect()), key=str) == [
        approx(row) for row in sorted(expected, key=str)
    ]


@pytest.fixture
def panel(spark):
    return make_dataframe(spark, "daily_bars", make_panel_rows())


def test_portfolio_backtest_trades_on_next_date_in_portfolio_calendar(spark, panel):
    # Jan 2 allocates 3:1, Jan 3 buys only BBB, Jan 6 has no gainers and Jan 7 buys only AAA.
    expected_gross_value = 75 * 0.98 + 25 * 1.08 + 100 * 1.0 + 100 * 1.05
    result = portfolios.portfolio_backtest(
        create_portfolio(spark, ["AAA", "BBB", "AAA", None]), panel, 100
    )
    assert_rows_approx_equal(
        result, [(1, january(2), january(8), 300, expected_gross_value, 0)]
    )
    # Only Jan 7 and 8 are in range. CCC's half of the allocation is unfilled because it has no bar on the trade date.
    result = portfolios.portfolio_backtest(
        create_portfolio(spark, ["AAA", "CCC"], after=january(6)), panel, 100
    )
    assert_rows_approx_equal(result, [(1, january(7), january(8), 100, 52.5, 50)])


def test_portfolio_bootstrap_repeats_each_date_by_its_weight(spark, panel):
    values_by_day = {2: 102, 3: 108, 6: 100, 8: 110}
    sample = np.repeat(
        list(values_by_day.values()),
        [
            reference_bootstrap_weight(42, 0, january(day_of_month))
            for day_of_month in values_by_day
        ],
    )
    result = portfolios.portfolio_bootstrap(create_portfolio(spark, ["BBB"]), panel)
    assert_rows_approx_equal(
        result, [(1, 4, len(sample), *np.percentile(sample, [99, 75, 50, 25]))]
    )


def test_value_at_risk_interpolates_between_the_worst_losses(spark):
    # There are 21 losses: nineteen of 0, one of 20 and one of 50. The 99th percentile falls at index 19.8.
    bars = create_bars_from_closes(spark, AAA=[10] * 20 + [8, 4])
    assert_rows_approx_equal(
        portfolios.compute_value_at_risk(create_portfolio(spark, ["AAA"]), bars),
        [(1, 21, 20, 44, 35, 50)],
    )
    assert_rows_approx_equal(
        portfolios.compute_value_at_risk(
            create_portfolio(spark, ["AAA"], after=day(2)), bars
        ),
        [],
    )


def test_var_breaches_count_only_days_below_trailing_percentile(spark):
    result = portfolios.count_value_at_risk_breaches(
        create_portfolio(spark, ["AAA"]),
        create_bars_from_closes(spark, AAA=[8] * 252 + [4, 4, 8]),
    )
    assert_rows_approx_equal(result, [(1, 4, 1, day(252), 1)])


def test_buy_and_hold_treats_unpriced_holdings_as_cash_and_forward_fills(spark):
    bars = create_bars_from_closes(spark, AAA=[10, 20], BBB=[None] * 35 + [4, 2])
    result = portfolios.compute_buy_and_hold_value(
        create_portfolio(spark, ["AAA", "BBB", "NEVER"], fund=300.0), bars
    )
    assert_rows_approx_equal(
        result,
        [(1, date(2020, 1, 1), day(1), 1, 400), (1, date(2020, 2, 1), day(36), 2, 350)],
    )


def test_holdings_exit_on_stop_loss_plateau_or_period_end(spark):
    bars = create_bars_from_closes(
        spark,
        LOSS=[10, 12, 9.5, 9, 1],
        FLAT=[10] + [11] * 25,
        BOTH=[10] * 20 + [9],
        END=[10] * 20,
        ONE=[5],
    )
    result = portfolios.find_stop_loss_plateau_exits(
        create_portfolio(spark, ["LOSS", "FLAT", "BOTH", "END", "ONE"]), bars
    )
    assert_rows_approx_equal(
        result.select("symbol", "exit_date", "reason", "growth"),
        [
            ("LOSS", day(3), "stop_loss", 0.9),
            ("FLAT", day(21), "plateau", 1.1),
            ("BOTH", day(20), "stop_loss", 0.9),
            ("END", day(19), "period_end", 1),
            ("ONE", day(0), "period_end", 1),
        ],
    )


def test_trailing_stop_exits_and_reenters_on_next_rise(spark):
    result = series.simulate_stop_and_reenter_trades(
        create_bars_from_closes(spark, AAA=[10, 8, 10, 20, 19, 18, 15, 16, 20])
    )
    assert_rows_approx_equal(
        result, [("AAA", 1, day(2), day(5), 1.8), ("AAA", 2, day(7), None, 1.25)]
    )


def test_drawdowns_report_earliest_peak_and_trough(spark):
    result = series.symbol_drawdowns(
        create_bars_from_closes(
            spark, BACK=[5, 10, 10, 6, 6, 10, 9], DOWN=[4, 1, 3], UP=[1, 1, 2]
        )
    )
    assert_rows_approx_equal(
        result,
        [
            ("BACK", 0.6, day(1), day(3), day(5)),
            ("DOWN", 0.25, day(0), day(1), None),
            ("UP", 1, None, None, None),
        ],
    )


def test_position_exits_at_last_price_when_exit_bar_is_missing(spark):
    # Day 0 allocates 10:30 and day 1 allocates all 40 to AAA. BBB has no bar on day 1.
    result = variants.backtest_holding_periods(
        create_bars_from_closes(spark, AAA=[2, 3, 6], BBB=[4, None, 2]), (1, 2), 40
    )
    assert_rows_approx_equal(
        result, [(1, 2020, 3, 1, 80, 15 + 30 + 80), (2, 2020, 2, 0, 40, 30 + 15)]
    )


def test_top_gainers_backtest_with_one_and_all_gainers(spark, panel):
    # AAA and CCC tie on Jan 7; AAA wins because it was loaded first.
    result = variants.top_gainers_backtest(panel, (1, 3), 100, 1000)
    assert_rows_approx_equal(
        result, [(1, 3, 300, 98 + 100 + 105, 0), (3, 6, 300, 100.5 + 98 + 52.5, 50)]
    )


def test_walk_forward_selects_best_size_from_trailing_year(spark):
    # BIG gains 3 for a factor of 1.03 and SMALL gains 1 for a factor of 2, until SMALL halves in the last month.
    months = [date(2020 + offset // 12, offset % 12 + 1, 1) for offset in range(14)]
    prices = [(month, "BIG", 100, 103) for month in months] + [
        (month, "SMALL", 1, 2) for month in months[:-1]
    ]
    bars = make_dataframe(
        spark, "daily_bars", make_bar_rows([*prices, (months[-1], "SMALL", 1, 0.5)])
    )
    result = variants.run_walk_forward_selection(bars, (1, 3, 10))
    assert_rows_approx_equal(
        result, [(months[-1], 3, 0.75 * 1.03 + 0.25 * 2, 0.75 * 1.03 + 0.25 * 0.5)]
    )


def test_validate_bars_reports_every_rule_violation(spark):
    valid_bar = dict(
        symbol="AAA",
        open_price=2,
        high_price=3,
        low_price=2,
        close_price=3,
        adj_close=3,
    )
    cases = [
        (2, {}),
        (3, dict(open_price=math.nan, adj_close=0)),
        (4, {}),
        (6, dict(open_price=1)),
        (7, dict(adj_close=4)),
        (7, {}),
        (7, {}),
    ]
    rows = [
        valid_bar | overrides | dict(bar_id=n, trade_date=january(day_of_month))
        for n, (day_of_month, overrides) in enumerate(cases)
    ]
    assert_rows_approx_equal(
        quality.validate_bars(make_dataframe(spark, "daily_bars", rows)).select(
            "bar_id", "rule_name"
        ),
        [(1, "bad_open"), (1, "bad_adj_close"), (2, "weekend"), (3, "bad_range")]
        + [(4, "repeated"), (4, "conflicting"), (5, "repeated")],
    )


def test_gap_detection_uses_shared_trading_calendar(spark, panel):
    assert [row[:3] for row in quality.find_missing_bar_gaps(panel).collect()] == [
        ("BBB", january(7), january(7))
    ]


def test_fetch_audit_assigns_first_matching_outcome(spark):
    quote = make_vendor_line(january(2), 1, 2)
    content_length = len(quote) + 1
    requests = [
        dict(fetch_id=1, content_length=content_length),
        dict(fetch_id=2, content_length=content_length + 5),
        dict(fetch_id=3, content_length=2),
        dict(fetch_id=4),
        dict(fetch_id=5, content_length=content_length, failure=dict(kind="io")),
    ]
    lines = [
        (1, 0, quote),
        (1, 0, quote),
        (2, 0, quote),
        (3, 0, "é"),
        (3, 1, None),
        (5, 0, quote),
        (9, 0, quote),
    ]
    feed_lines = make_dataframe(
        spark,
        "feed_lines",
        [dict(zip(("fetch_id", "line_no", "line"), line)) for line in lines],
    )
    assert_rows_approx_equal(
        feed.audit_fetches(
            make_dataframe(spark, "fetch_log", requests), feed_lines
        ).drop("symbol"),
        [(1, 1, 1, 0, "ok"), (2, 1, 1, 5, "incomplete"), (3, 2, 0, -1, "no_quotes")]
        + [(4, 0, 0, None, "empty"), (5, 1, 1, 0, "failed")],
    )


def test_weekly_bar_is_split_adjusted(spark):
    columns = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "dividend_amount",
        "split_coefficient",
    )
    values_by_day = {
        6: (100, 120, 90, 110, 10, 4, 1),
        7: (56, 58, 50, 52, 30, None, 2),
        8: (52, 53, 51, 53, None, 1, 0),
    }
    rows = [
        dict(zip(columns, values), bar_id=n, symbol="AAA", trade_date=january(n))
        for n, values in values_by_day.items()
    ]
    result = periods.aggregate_period_bars(
        make_dataframe(spark, "daily_bars", rows), ["week"]
    )
    assert_rows_approx_equal(
        result, [("AAA", "week", january(6), 3, 50, 60, 45, 53, 50, 3, 2)]
    )


def test_lookback_growth_uses_as_of_prices_and_ranks_ties_equally(spark):
    bars = create_bars_from_closes(
        spark,
        AAA=[2, 4] + [None] * 365 + [8],
        BBB=[3, None, 6],
        CCC=[None, 5, 5],
        LATE=[None, None, 1, 9],
    )
    assert_rows_approx_equal(
        series.lookback_growth(bars, "2021-01-02", [1]),
        [
            ("AAA", 1, day(1), day(367), 2, 1),
            ("BBB", 1, day(0), day(2), 2, 1),
            ("CCC", 1, day(1), day(2), 1, 3),
        ],
    )


def test_volatility_skips_missing_dates(spark):
    # The growth factors are 1, 2, 3 and 1.
    result = series.rolling_volatility(
        create_bars_from_closes(spark, AAA=[1, 1, None, 2, 6, 6]), days=3
    )
    assert_rows_approx_equal(
        result, [("AAA", day(4), 2, 1, 1), ("AAA", day(5), 2, 1, 1)]
    )


def test_flat_or_missing_bar_ends_streak(spark):
    result = series.gainer_streaks(
        create_bars_from_closes(spark, AAA=[2, 3, 1, 2, 2], BBB=[2, None, 2, 1, 2])
    )
    assert_rows_approx_equal(
        result,
        [("AAA", day(0), day(1), 2, 3, False), ("AAA", day(3), day(4), 2, 2, True)],
    )


def test_quintile_ranking_includes_bars_without_next_bar(spark):
    result = cross_section.momentum_quintiles(
        create_bars_from_closes(spark, LOW=[1, 4], MID=[2], TOP=[3, 0.5])
    )
    assert_rows_approx_equal(result, [(2020, 1, 1, 1, 4, 1), (2020, 4, 1, 3, 0.5, 0)])


def test_equity_curve_compounds_and_retains_unfilled_cash(spark, panel):
    values = np.cumprod([100, 1.005, 0.98, 1, 1.025])
    peaks = np.maximum.accumulate(values)
    expected = zip(map(january, (2, 3, 6, 7, 8)), values, peaks, values / peaks)
    assert_rows_approx_equal(variants.compute_equity_curve(panel, 100.0), expected)


def test_backtest_attribution_by_symbol_and_sector(spark, panel):
    # AAA is allocated 75 and 50, BBB 25 and 80, and CCC 20 and an unfilled 50.
    result = attribution.symbol_attribution(
        panel, scenarios(spark, whole=(100, 5))
    ).drop("scenario_id")
    assert_rows_approx_equal(
        result,
        [("AAA", 2, 125, 126, 0), ("BBB", 2, 105, 107, 0), ("CCC", 2, 70, 18, 50)],
    )
    sectors = make_dataframe(
        spark, "listings", [dict(symbol="AAA", sector="Food"), dict(symbol="BBB")]
    )
    result = (
        attribution.sector_year_rollup(panel, sectors, 100)
        .filter("trade_year IS NULL")
        .drop("trade_year")
    )
    assert_rows_approx_equal(
        result,
        [
            ("sector", "Food", 2, 125, 126),
            ("sector", None, 4, 175, 125),
            ("total", None, 6, 300, 251),
        ],
    )


def test_window_length_sweep_and_rolling_comparison(spark, panel):
    # The signals on Jan 2, 3 and 7 yield gross values of 100.5, 98 and 52.5.
    result = attribution.window_length_sweep(panel, 100).select(
        "trading_window", "invested", "gross_value"
    )
    assert_rows_approx_equal(
        result,
        [(1, 0, 0), (2, 100, 52.5), (3, 100, 52.5), (4, 200, 150.5), (5, 300, 251)],
    )
    result = attribution.rolling_comparison(panel, 100, window=3).select(
        "period_end", "invested", "gross_value", "p50"
    )
    assert_rows_approx_equal(
        result,
        [
            (january(6), 200, 198.5, 200),
            (january(7), 100, 98, 311 / 3),
            (january(8), 100, 52.5, 106),
        ],
    )


def test_rule_grid_varies_direction_and_weighting(spark, panel):
    # Weighting by relative gain allocates 3:2 on Jan 2, 8:5 on Jan 3, 1:5 on Jan 7 and 1:2 on Jan 8.
    expected_next = 102 + (800 + 450) / 13 + 105 / 6
    expected_previous = (816 + 475) / 13 + (99 + 450) / 6 + 102 / 3
    result = variants.backtest_rule_grid(
        panel, scenarios(spark, whole=(100, 5))
    ).filter("close_basis = 'adj_close'")
    assert_rows_approx_equal(
        result.select("trade_on", "weighting", "gross_value"),
        [("next", "absolute", 251), ("next", "relative", expected_next)]
        + [
            ("previous", "absolute", 246.1),
            ("previous", "relative", expected_previous),
        ],
    )


def test_single_symbol_random_basket_matches_standalone_backtest(spark, panel):
    totals_by_symbol = {"AAA": (200, 203), "BBB": (200, 208), "CCC": (200, 90)}
    sampled_symbols = [
        min(totals_by_symbol, key=lambda symbol: reference_draw(42, trial, symbol))
        for trial in range(6)
    ]
    result = variants.backtest_random_baskets(panel, 100, 1000, trials=6, basket_size=1)
    expected = [
        (trial, symbol, *totals_by_symbol[symbol])
        for trial, symbol in enumerate(sampled_symbols)
    ]
    assert_rows_approx_equal(
        result.selectExpr("trial", "basket[0]", "invested", "gross_value"), expected
    )


def test_block_bootstrap_compounds_sampled_blocks(spark):
    # Six growth factors form two overlapping blocks of five: the first compounds to 2 and the second to 3.
    outcomes = [
        math.prod(2 + reference_draw(42, trial, block) % 2 for block in range(2))
        for trial in range(30)
    ]
    result = resampling.block_bootstrap_horizon(
        create_bars_from_closes(spark, AAA=[1, 2, 2, 2, 2, 2, 6]), [10], trials=30
    )
    assert_rows_approx_equal(
        result, [(10, np.mean(outcomes), *np.percentile(outcomes, [99, 75, 50, 25, 1]))]
    )


def test_empty_bootstrap_replicates_are_excluded(spark):
    weights = [
        [reference_bootstrap_weight(42, replicate, day(offset)) for offset in range(2)]
        for replicate in range(100)
    ]
    quartiles = np.array(
        [
            np.percentile(np.repeat([2, 4], counts), 25)
            for counts in weights
            if any(counts)
        ]
    )
    inputs = create_bars_from_closes(spark, AAA=[2, 4]), scenarios(spark, both=(10, 2))
    result = resampling.bootstrap_intervals(*inputs, replicates=100).filter(
        "percent_level = 25"
    )
    assert_rows_approx_equal(
        result, [("both", 25, len(quartiles), 10 * quartiles.mean(), 20, 40)]
    )
    standard_error = quartiles.std(ddof=1) / math.sqrt(len(quartiles))
    result = resampling.bootstrap_to_precision(*inputs, target_error=1)
    assert_rows_approx_equal(
        result, [("both", 100, True, quartiles.mean(), standard_error)]
    )


def test_open_prices_are_back_adjusted_for_splits_and_dividends(spark):
    corporate_actions = [
        dict(dividend_amount=9),
        dict(split_coefficient=2),
        dict(dividend_amount=2.5, split_coefficient=0),
    ]
    rows = [
        row | action
        for row, action in zip(
            make_bar_rows([(day(offset), "AAA", 20, 10) for offset in range(3)]),
            corporate_actions,
        )
    ]
    result = quality.restate_adjusted_prices(
        make_dataframe(spark, "daily_bars", rows)
    ).drop("symbol")
    assert_rows_approx_equal(
        result, [(day(0), 0.4, 8, 2.5), (day(1), 0.8, 16, 1.25), (day(2), 1, 20, 1)]
    )


def test_universe_coverage_assigns_first_matching_status(spark, panel):
    result = quality.compute_universe_coverage(
        listings(spark, "AAA", "CCC", "DDD"), panel
    ).drop("first_date", "last_date")
    assert_rows_approx_equal(
        result,
        [
            ("AAA", 5, "current"),
            ("BBB", 4, "unlisted"),
            ("CCC", 4, "stale"),
            ("DDD", 0, "missing"),
        ],
    )


def test_uncorrelated_symbols_are_grouped_transitively(spark):
    fast = np.tile([0.05, -0.05], 30)
    slow = np.tile([0.05, 0.05, -0.05, -0.05], 15)
    bars = create_bars_from_closes(
        spark, AAA=1 + fast, BBB=1 + slow, SUM=1 + fast + slow, FLAT=np.ones(60)
    )
    peers = make_dataframe(
        spark,
        "listings",
        [dict(symbol=symbol, industry="x") for symbol in ("AAA", "BBB", "SUM", "FLAT")],
    )
    pairs = correlation.industry_correlations(bars, peers).drop(
        "industry", "common_dates"
    )
    assert_rows_approx_equal(
        pairs, [("AAA", "BBB", 0), ("AAA", "SUM", 0.5**0.5), ("BBB", "SUM", 0.5**0.5)]
    )
    groups = correlation.comovement_groups(bars, peers)
    assert_rows_approx_equal(
        groups,
        [
            ("AAA", "AAA", 3, 1),
            ("BBB", "AAA", 3, 1),
            ("SUM", "AAA", 3, 2),
            ("FLAT", "FLAT", 1, 0),
        ],
    )
