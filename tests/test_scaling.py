"""Verify that skew mitigation preserves results and that query plans are suitable for large clusters."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from marketframe.operators import correlation, holdings, partitioning
from marketframe.operators.components import connected_components
from marketframe.operators.cross_section import build_daily_cross_section
from marketframe.operators.feed import quote_revisions
from marketframe.operators.periods import aggregate_period_bars
from marketframe.operators.ranking import with_running_totals
from marketframe.operators.series import rolling_volatility
from marketframe.operators.updates import get_latest_feed_bars
from marketframe.operators.variants import backtest_rule_grid
from marketframe.plans.catalog import get_all_queries, load_duckdb_sql
from marketframe.session import changed_settings
from marketframe.sources.tables import read_table
from tests.building import (
    make_bar_rows,
    make_dataframe,
    january,
    scenarios,
    make_vendor_line,
)
from tests.comparing import assert_same_table, run_duckdb

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def create_ten_bars_per_symbol(spark, num_symbols):
    price_exprs = (
        f"1D AS {name}"
        for name in ("open_price", "high_price", "low_price", "split_coefficient")
    )
    return spark.range(10 * num_symbols).selectExpr(
        "id AS bar_id",
        "string(id div 10) AS symbol",
        "date'2020-01-01' + int(id % 10) AS trade_date",
        *price_exprs,
        *(
            f"2D AS {name}"
            for name in ("close_price", "adj_close", "volume", "dividend_amount")
        ),
    )


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(3_000_000)
    assert partitioning.has_hot_key(df, F.expr("if(id % 3 = 0, -1, id % 5000)"))
    assert not partitioning.has_hot_key(df, F.expr("id % 5000"))


def test_join_side_is_broadcast_only_below_size_threshold(
    spark, plan_of, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1000)
    for num_rows, strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        assert strategy in plan_of(
            spark.range(5000).join(
                partitioning.broadcast_if_small(spark.range(num_rows)), "id"
            )
        )


def test_salted_join_distributes_hot_key_and_preserves_matches(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100 + 1) AS key"
    )
    joined_df = partitioning.salted_join(
        skewed_df, spark.range(101).selectExpr("id AS key"), "key", "id"
    )
    rows = (
        joined_df.selectExpr("id", "key", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert sorted(rows.id) == list(range(60_000))
    assert rows[rows.key == 0].task.value_counts().max() < 10_000


def test_running_totals_are_correct_for_group_split_across_partitions(
    spark, everything_hot
):
    df = spark.range(5000).selectExpr("int(id < 100) AS team", "id")
    result = (
        with_running_totals(df, "team", [F.desc("id")], "id")
        .where("team = 0")
        .collect()
    )
    expected = {
        row_id: (5000 - row_id, sum(range(row_id, 5000)), 4900)
        for row_id in range(100, 5000)
    }
    assert {
        row.id: (row.running_count, row.running_sum, row.group_size) for row in result
    } == expected


@pytest.mark.parametrize("run_lengths", [[900], [1, 500, 2, 3, 1, 90, 1], [1] * 300])
def test_quote_revisions_for_hot_key_are_merged_across_partitions(
    spark, everything_hot, run_lengths
):
    closes = [
        1 + run % 2 for run, length in enumerate(run_lengths) for _ in range(length)
    ]
    rows = [
        dict(
            fetch_id=fetch_id,
            line_no=0,
            symbol="AAA",
            line=make_vendor_line(january(2), 1, close),
        )
        for fetch_id, close in enumerate(closes)
    ]
    versions = (
        quote_revisions(make_dataframe(spark, "feed_lines", rows))
        .orderBy("version_no")
        .toArrow()
        .to_pydict()
    )
    run_starts = [0, *accumulate(run_lengths[:-1])]
    assert versions["version_no"] == list(range(1, len(run_starts) + 1))
    assert versions["sightings"] == run_lengths
    assert (versions["from_fetch_id"], versions["to_fetch_id"]) == (
        run_starts,
        [*run_starts[1:], None],
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(400), 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
        ).collect()
    )
    assert roots == {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize("name", ["industry_correlations", "comovement_groups"])
def test_blockwise_industry_correlation_matches_duckdb(spark, medium_dir, name):
    bars = read_table(spark, medium_dir, "daily_bars")
    listings = read_table(spark, medium_dir, "listings")
    result = getattr(correlation, name)(bars, listings, block_size=2)
    assert_same_table(
        result.toArrow(), run_duckdb(load_duckdb_sql(QUERIES[name]), medium_dir)
    )


def test_salted_multi_task_portfolio_backtest_matches_duckdb(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(holdings, "MEMBERS_PER_TASK", 2)
    query = QUERIES["portfolio_backtest"]
    assert_same_table(
        query(spark, awkward_dir).toArrow(),
        run_duckdb(load_duckdb_sql(query), awkward_dir),
    )


def test_cross_section_returns_one_row_for_skewed_date(spark, everything_hot):
    bars = make_dataframe(
        spark,
        "daily_bars",
        make_bar_rows([(january(2), "AAA", 1, close) for close in range(100)]),
    )
    [row] = build_daily_cross_section(bars).collect()
    assert (row.bar_count, [bar.adj_close for bar in row.bars]) == (
        100,
        list(range(100)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS key"
    )
    lookup_df = spark.range(50).toDF("key")
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = partitioning.lookup_join(skewed_df, lookup_df, ["key"], how)
        rows = (
            joined_df.selectExpr("id", "key", "spark_partition_id() AS task")
            .toArrow()
            .to_pandas()
        )
    assert sorted(rows.id) == sorted(
        skewed_df.join(lookup_df, "key", how).toArrow()["id"].to_pylist()
    )
    assert all(rows[rows.key == 0].task.value_counts() < 50_000)


def test_feed_lines_are_deduplicated_before_shuffle_by_symbol(spark, small_dir, capsys):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with changed_settings(spark, conf_overrides):
        get_latest_feed_bars(
            *(read_table(spark, small_dir, name) for name in ("feed_lines", "listings"))
        ).explain()
    plan_above_feed_scan = capsys.readouterr().out.partition(
        "FileScan parquet [fetch_id"
    )[0]
    assert (
        "trade_date" in re.findall(r"hashpartitioning\(.*?\)", plan_above_feed_scan)[-1]
    )


@pytest.mark.parametrize(
    "name",
    ["scenario_windows", "report_lines", "symbol_attribution", "portfolio_bootstrap"],
)
def test_scenario_and_portfolio_queries_use_equi_joins(
    spark, small_dir, plan_of, nothing_is_small, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        plan_of(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_portfolio_value",
        "backtest_rule_grid",
        "rolling_volatility",
        "symbol_drawdowns",
        "gainer_streaks",
    ],
)
def test_bars_are_shuffled_by_symbol_once(spark, small_dir, plan_of, name):
    assert (
        plan_of(QUERIES[name](spark, small_dir)).count("hashpartitioning(symbol") == 1
    )


@pytest.mark.parametrize("hot", [False, True])
def test_period_bars_partition_count_scales_with_input_size(spark, monkeypatch, hot):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(partitioning, "is_hot", lambda *counts: hot)
    yearly_bars = aggregate_period_bars(
        create_ten_bars_per_symbol(spark, 1000), ["year"]
    ).withColumn("task", F.spark_partition_id())
    bars_per_partition = (
        yearly_bars.toArrow().to_pandas().groupby("task").bar_count.sum()
    )
    assert bars_per_partition.sum() == 10_000
    assert bars_per_partition.max() < 1000


@pytest.mark.parametrize("hot", [False, True])
def test_rule_grid_partition_count_scales_with_input_size(
    spark, plan_of, monkeypatch, hot
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(partitioning, "is_hot", lambda *counts: hot)
    grid = backtest_rule_grid(
        create_ten_bars_per_symbol(spark, 1000), scenarios(spark, whole=(100, 10))
    )
    assert re.findall(r"hashpartitioning\(symbol#\d+, (\d+)\)", plan_of(grid)) == ["20"]
    assert [(row.invested, row.gross_value) for row in grid.collect()] == [
        pytest.approx((900, 1800))
    ] * 8


def test_bars_bucketed_by_symbol_are_not_shuffled(spark, small_dir, plan_of, tmp_path):
    writer = read_table(spark, small_dir, "daily_bars").write.bucketBy(4, "symbol")
    writer.saveAsTable("bucketed_bars", path=str(tmp_path / "bars"))
    assert "Exchange" not in plan_of(rolling_volatility(spark.table("bucketed_bars")))


def test_top_gainers_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        QUERIES["top_gainers_backtest"](spark, small_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    assert "GreaterThan(trade_date,2023-02-28)" in plan_of(
        QUERIES["filter_lookback_years"](spark, small_dir)
    )
    plan = plan_of(QUERIES["daily_gain_total"](spark, small_dir))
    assert "GreaterThan(open_price,0.0)" in plan
    assert (
        "ReadSchema: struct<trade_date:date,open_price:double,adj_close:double>" in plan
    )


def test_quote_line_is_split_once(spark, small_dir, plan_of):
    assert plan_of(QUERIES["enrich_quotes"](spark, small_dir)).count("split(") == 1
