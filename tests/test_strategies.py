"""Test the backtest, benchmark and report on a panel small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from marketframe.functions.draws import (
    unpack_draw_matrix,
    pack_draws,
    poisson_weight_matrix,
)
from marketframe.operators import backtest, benchmark
from marketframe.operators.calendar import get_latest_trading_dates, filter_recent_bars
from marketframe.operators.cross_section import capped_allocation
from marketframe.operators.report import parse_report, report_lines
from marketframe.operators.resampling import bootstrap_dates
from marketframe.plans.benchmarks import queries
from tests.building import (
    make_bar_rows,
    make_dataframe,
    january,
    make_panel_rows,
    scenarios,
)


@pytest.fixture
def panel(spark):
    return make_dataframe(spark, "daily_bars", make_panel_rows())


def compute_scenario_totals(bars, scenarios_df, trade_on):
    rows = backtest.momentum_backtest(bars, scenarios_df, trade_on=trade_on).collect()
    return {
        row.scenario_id: (
            row.period_start.day,
            row.invested,
            row.gross_value,
            row.unfilled_amount,
        )
        for row in rows
    }


@pytest.mark.parametrize(
    ("trade_on", "whole", "short"),
    [
        ("previous", (2, 300, 246.1, 50), (6, 20, 14.55, 5)),
        ("next", (2, 300, 251, 50), (6, 10, 5.25, 5)),
    ],
)
def test_backtest_totals_per_trading_window(spark, panel, trade_on, whole, short):
    scenarios_df = scenarios(
        spark,
        whole=(100, 5),
        short=(10, 3),
        overlong=(100, 50),
        single=(100, 1),
        none=(100, 0),
    )
    expected = {
        "whole": approx(whole),
        "short": approx(short),
        "overlong": approx(whole),
        "single": (8, 0, 0, 0),
    }
    assert compute_scenario_totals(panel, scenarios_df, trade_on) == expected
    assert compute_scenario_totals(
        panel, scenarios(spark, alone=(10, 3)), trade_on
    ) == {"alone": approx(short)}


def test_position_amounts_and_gross_values(panel):
    positions = backtest.allocate_proportional(panel, 100, 5, trade_on="next")
    amounts = {
        (row.signal_date.day, row.trade_date.day, row.symbol): row.amount
        for row in positions.collect()
    }
    assert amounts == approx(
        {
            (2, 3, "AAA"): 75,
            (2, 3, "BBB"): 25,
            (3, 6, "BBB"): 80,
            (3, 6, "CCC"): 20,
            (7, 8, "AAA"): 50,
            (7, 8, "CCC"): 50,
        }
    )
    gross_values = sorted(
        row.gross_value for row in backtest.value_positions(positions, panel).collect()
    )
    assert gross_values == approx([18, 27, 52.5, 73.5, 80])


def test_duplicate_bar_is_traded_twice(spark):
    bars_with_duplicate = make_dataframe(
        spark, "daily_bars", [*make_panel_rows(), make_panel_rows()[1]]
    )
    assert compute_scenario_totals(
        bars_with_duplicate, scenarios(spark, whole=(100, 5)), "previous"
    ) == {"whole": approx((2, 300, 327.7, 50))}


def test_nothing_is_invested_without_gainers(spark):
    flat_bars = make_dataframe(
        spark,
        "daily_bars",
        [row | {"adj_close": row["open_price"]} for row in make_panel_rows()],
    )
    row = benchmark.compare_strategies(
        flat_bars, scenarios(spark, whole=(100, 5)), trade_on="previous"
    ).first()
    assert row[3:] == (0, 0, 0, 0, 0, 0)


def test_trading_window_supports_dates_in_year_one(spark):
    bars = make_dataframe(
        spark,
        "daily_bars",
        make_bar_rows([(date(1, 1, day), "AAA", 1, 2) for day in (1, 2, 3)]),
    )
    assert filter_recent_bars(bars, 2).count() == 2


def test_invalid_arguments_raise_value_error(panel):
    with pytest.raises(ValueError, match="trade_on"):
        backtest.allocate_proportional(panel, 100, 5, trade_on="tomorrow")
    with pytest.raises(ValueError, match="at least one date"):
        get_latest_trading_dates(panel, 0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_benchmark_is_independent_of_partitioning(spark, panel, partitions):
    row = benchmark.bootstrap_benchmark(
        panel.repartition(partitions),
        scenarios(spark, whole=(100, 5)),
        trade_on="previous",
    ).first()
    assert row[1:] == approx((300, 6, 322.5, 321.375, 314.5, 294.5))


def test_total_gross_value_covers_valid_scenarios_and_is_zero_for_one_day_window(
    spark, panel
):
    scenarios_df = scenarios(spark, whole=(100, 5), single=(100, 1), none=(100, 0))
    totals = backtest.total_gross_value(panel, scenarios_df, trade_on="previous")
    assert dict(totals.collect()) == approx({"whole": 246.1, "single": 0})


def test_percentiles_without_resampling(spark, panel):
    values = benchmark.compute_equal_weight_value(
        panel, scenarios(spark, whole=(100, 5)), trade_on="previous"
    )
    assert benchmark.compute_value_percentiles(values).first()[1:] == approx(
        (322.32, 318, 311, 300)
    )


def test_bootstrap_weights_are_poisson_and_match_in_sql_and_numpy(spark):
    def collect_packed_draws(seed, replicates, days):
        return spark.range(replicates).select(pack_draws(seed, "id", days)).toArrow()[0]

    assert unpack_draw_matrix(collect_packed_draws(42, 1, [january(6)])).tolist() == [
        [3444193622]
    ]
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(400)]
    weights = poisson_weight_matrix(collect_packed_draws(7, 50, days))
    assert (weights.mean(), weights.var()) == approx((1, 1), abs=0.03)
    assert not np.array_equal(
        weights, poisson_weight_matrix(collect_packed_draws(8, 50, days))
    )

    calendar = make_dataframe(
        spark, "daily_bars", [dict(trade_date=day) for day in days]
    ).select("trade_date")
    sql_weights = {
        (row.replicate, row.trade_date): row.weight
        for row in bootstrap_dates(calendar, 50, seed=7).collect()
    }
    assert sql_weights == {
        (replicate, days[day]): weight
        for (replicate, day), weight in np.ndenumerate(weights)
        if weight
    }


@pytest.mark.parametrize(
    ("trade_on", "gross_value"), [("previous", 31626.128691), ("next", 31832.115143)]
)
def test_matches_known_results_on_long_unbalanced_panel(
    spark, medium_dir, trade_on, gross_value
):
    """Use synthetic prices derived from ``lineitem``: ten symbols, with about one bar in eleven missing."""
    bars = (
        spark.read.parquet(f"{medium_dir}/lineitem.parquet")
        .groupBy(
            F.expr("date(l_shipdate) AS trade_date"),
            F.expr("string(l_suppkey % 10) AS symbol"),
        )
        .agg(
            F.expr(
                "5000 + sum(bigint(rint(l_extendedprice * 100))) % 10000 AS open_cents"
            ),
            F.expr("sum(l_orderkey + l_partkey) % 601 - 300 AS move_cents"),
        )
        .selectExpr(
            "*",
            "open_cents / 100 AS open_price",
            "(open_cents + move_cents) / 100 AS adj_close",
        )
    )
    row = benchmark.compare_strategies(
        bars, scenarios(spark, long=(35, 1000)), trade_on=trade_on
    ).first()
    assert (row.period_start, row.period_end) == (date(1999, 2, 9), date(2001, 11, 4))
    assert row[3:] == approx(
        (34930, gross_value, 35454.104011, 35094.811317, 34906.641520, 34756.198610),
        abs=1e-5,
    )


def test_capped_allocation_redistributes_excess_repeatedly(spark):
    changes = {"A": 1000, "B": 100, "C": 3, "D": 2, "E": 2, "F": 1}
    bars = make_dataframe(
        spark,
        "daily_bars",
        make_bar_rows(
            [(january(2), symbol, 1, 1 + change) for symbol, change in changes.items()]
        ),
    )
    amounts = {row.symbol: row.amount for row in capped_allocation(bars, 24).collect()}
    assert amounts == approx({"A": 8, "B": 8, "C": 3, "D": 2, "E": 2, "F": 1})


def test_report_lines_match_expected_text(spark):
    comparison = spark.sql(
        """SELECT 's' AS scenario_id, DATE '2020-01-02' AS period_start, DATE '2020-01-08' AS period_end,
                  300D AS invested, 246.1D AS gross_value, 322.5D AS p99, 321.375D AS p75, 314.5D AS p50,
                  double(NULL) AS p25"""
    )
    assert [
        row.line for row in report_lines(comparison).orderBy("line_no").collect()
    ] == [
        "Trading period : 2020-01-02 to 2020-01-08",
        "Total investment value : 300.0",
        "Total return of greedy investment : 246.1",
        "Monte Carlo simulation randomization with the same investment value as greedy simulation",
        "99 percentile return : 322.5",
        "75 percentile return : 321.375",
        "50 percentile return : 314.5",
        "25 percentile return : n/a",
    ]


def test_report_amounts_round_trip_through_parser(spark, awkward_dir):
    lines = parse_report(queries.report_lines(spark, awkward_dir)).filter("line_no = 1")
    expected_capital = queries.equal_weight_value(spark, awkward_dir).select(
        "scenario_id", "capital"
    )
    assert dict(lines.select("scenario_id", "amount").collect()) == dict(
        expected_capital.collect()
    )
