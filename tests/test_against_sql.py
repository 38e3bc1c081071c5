"""Tests that every query with an exact result returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketframe.plans.catalog import get_all_queries, load_duckdb_sql
from tests.comparing import assert_same_table, run_duckdb

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if load_duckdb_sql(query)]

# One query for each plan that changes under key skew.
SKEW_SENSITIVE_QUERIES = [
    "quote_revisions",
    "update_backtest_ledger",
    "restate_adjusted_prices",
    "value_positions",
    "backtest_rule_grid",
    "momentum_quintiles",
    "capped_allocation",
    "lookback_growth",
    "portfolio_backtest",
]

# Queries that could fail on empty input because they write files, read back their output or iterate.
EMPTY_INPUT_QUERIES = [
    "refresh_quote_store",
    "scheduled_quote_refresh",
    "publish_bar_table",
    "feed_to_comparison",
    "scenario_reports",
    "update_backtest_ledger",
    "newest_first",
    "top_gainers_backtest",
    "bootstrap_to_precision",
    "block_bootstrap_horizon",
    "comovement_groups",
    "reinvestment_trials",
    "stream_ingest_quotes",
    "stream_running_backtest",
]


def check(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(),
        run_duckdb(load_duckdb_sql(QUERIES[name]), data_dir),
    )


@pytest.fixture(scope="module")
def finished_checks(request, spark):
    """Run the selected checks concurrently, since a single query on these small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "finished_checks" in item.fixturenames
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"])
        for case in selected_cases
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_matches_sql_on_sample_and_edge_case_tables(finished_checks, name, tables):
    finished_checks[name, tables].result()


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_matches_sql_with_skew_handling(spark, awkward_dir, everything_hot, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    check(spark, name, empty_dir)
