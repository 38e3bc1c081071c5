"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from marketframe import cli
from marketframe.plans.catalog import get_all_queries
from marketframe.sources.monthly_table import MonthlyTable
from marketframe.sources.versioned_table import VersionedTable
from tests.awkward_tables import make_edge_case_tables
from tests.building import (
    PANEL,
    january,
    make_vendor_line,
    write_panel_store,
    write_table,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)
    return lambda arguments: cli.main(arguments.split())


def test_ingests_landing_files_and_writes_report(run, tmp_path):
    (tmp_path / "landing").mkdir()
    for symbol in ("AAA", "BBB"):
        lines = [
            make_vendor_line(january(day), *bars[symbol])
            for day, bars in PANEL.items()
            if symbol in bars
        ]
        (tmp_path / "landing" / f"{symbol}.csv").write_text("\n".join(lines))
    (tmp_path / "scenarios.csv").write_text(
        "scenario_id,daily_limit,trading_window\nweek,100,5\n"
    )

    period = "--start 2020-01-01 --end 2020-02-01"
    run(
        f"ingest --landing {tmp_path}/landing --store {tmp_path}/store {period} --symbols AAA"
    )
    run(
        f"report --store {tmp_path}/store --output {tmp_path}/out --scenarios {tmp_path}/scenarios.csv --trade-on next"
    )
    assert [file.name for file in tmp_path.glob("store/*.csv")] == ["AAA.csv"]
    assert (tmp_path / "out/result-week/report.txt").read_text().splitlines()[:3] == [
        "Trading period : 2020-01-02 to 2020-01-08",
        "Total investment value : 200.0",
        "Total return of greedy investment : 203.0",
    ]


def test_query_command_writes_all_rows(run, spark, small_dir, tmp_path):
    run(f"query --name daily_gain_total --data {small_dir} --output {tmp_path}")
    output_df = VersionedTable(spark, tmp_path / "daily_gain_total").read()
    assert (
        output_df.count()
        == get_all_queries()["daily_gain_total"](spark, small_dir).count()
    )


def test_stream_processes_available_data_and_stops(run, spark, tmp_path):
    updates = make_edge_case_tables()["bar_updates"]
    write_table(
        tmp_path / "bar_updates.parquet" / "first.parquet", "bar_updates", updates
    )
    run(f"stream-updates --data {tmp_path} --output {tmp_path}/out --keep lateness")
    hourly_df = VersionedTable(spark, tmp_path / "out" / "hours").read()
    assert sum(row.deliveries for row in hourly_df.collect()) == len(updates)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("refresh --data {data} --store {store} {period}", "files_before"),
        ("load --store {store}", "bars"),
        (
            "compare --store {store} --scenarios {data}/scenarios.parquet --trade-on next --seed 7",
            "comparison",
        ),
        (
            "run-all --data {data} --store {store} {period} --trade-on next",
            "comparison",
        ),
        ("merge-history --data {data}", "quote_history"),
        ("upsert-bars --data {data}", "bars"),
        ("publish --data {data} --folder {data}/published --edition 1", "bars"),
        ("update-ledger --data {data} --daily-limit 5", "ledger"),
        ("stream-quotes --data {data} {period}", "quarantine"),
        ("stream-timeouts --data {data}", "request_status"),
    ],
)
def test_command_writes_output_table(run, spark, tmp_path, command, table):
    for name, rows in make_edge_case_tables().items():
        write_table(tmp_path / f"{name}.parquet" / "first.parquet", name, rows)
    store = write_panel_store(tmp_path / "store")
    arguments = command.format(
        data=tmp_path, store=store, period="--start 2020-01-01 --end 2025-01-01"
    )
    run(f"{arguments} --output {tmp_path}/out")
    table_cls = (
        MonthlyTable
        if command.startswith(("merge-history", "upsert-bars", "publish"))
        else VersionedTable
    )
    assert table_cls(spark, tmp_path / "out" / table).read().count() > 0


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(get_all_queries())


def test_every_query_is_listed(run, capsys):
    run("list")
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments",
    [
        "ingest --landing in --store out --start 2020-01-01",
        "ingest --landing in --store out --start 2020-02-30 --end 2021-01-01",
        "ingest --landing in --store out --start 2021-01-01 --end 2020-01-01",
        "compare --store in --scenarios s.csv --trade-on next",
    ],
)
def test_rejects_missing_or_malformed_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(arguments)
