"""Tests for batch job output on disk, including recovery from interruptions and idempotent reruns.

The vendor messages and malformed lines are synthetic test data.
"""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.dataset
import pytest
from pytest import approx

from marketframe.jobs import (
    comparison,
    exports,
    ingest,
    loading,
    maintenance,
    publishing,
)
from marketframe.operators.quotes import parse_stored_quotes
from marketframe.sources import published_months
from marketframe.sources.monthly_table import MonthlyTable
from marketframe.sources.quote_files import STORED_FIELDS, read_quotes
from marketframe.sources.tables import read_table
from marketframe.sources.versioned_table import VersionedTable
from tests.building import (
    make_bar_rows,
    make_dataframe,
    january,
    listings,
    make_panel_rows,
    scenarios,
    make_vendor_line,
    write_panel_store,
)
from tests.comparing import assert_same_table

# Linux denies read access to this file, even for root.
WRITE_ONLY_FILE = Path("/sys/bus/cpu/uevent")

HEADER = ",".join(STORED_FIELDS)
SAMPLE_CSV_RESPONSE = """\
timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient
2020-01-09,100,101,99,101,101,1000,0,1
2020-01-08,100.1,101,99,100.3,100.3,1000,0,1
2020-01-07,100,101,99,101,101,1000,0,
2020-01-06,100,101,99,101,101,1000,0,1,7
2020-01-03,100,101,97,99,98,1000,0,1,,
2020-01-02,100,103,99,103,103,1000,0,1
{"Note": "rate limit"}
"""


def read_files(directory):
    return {path.name: path.read_text() for path in directory.iterdir()}


def create_panel_feed(spark):
    rows = [
        dict(
            fetch_id=ord(row["symbol"][0]),
            line_no=row["bar_id"],
            symbol=row["symbol"],
            line=line,
        )
        for row in make_panel_rows()
        for line in [
            make_vendor_line(row["trade_date"], row["open_price"], row["adj_close"])
        ]
    ]
    return make_dataframe(spark, "feed_lines", rows)


def stop_here(*_arguments, **_options):
    raise InterruptedError


def test_ingest_is_idempotent_and_reports_unreadable_responses(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    landing_dir.mkdir()
    (landing_dir / "AAA.csv").write_text(SAMPLE_CSV_RESPONSE, newline="\r\n")
    (landing_dir / "BAD.csv").write_bytes(b"\xff\xfe\x00\x80 not text")
    expected = {
        "AAA.csv": f"{HEADER}\n"
        "2020-01-08,100.1,101,99,100.3,100.3,1000,0,1,AAA,0.20000458\n"
        "2020-01-03,100,101,97,99,98,1000,0,1,AAA,-2.0\n",
        "BAD.csv": f"{HEADER}\n",
    }
    for _ in range(2):
        report = ingest.ingest_responses(
            spark, landing_dir, store_dir, "2020-01-02", "2020-01-09"
        )
        assert read_files(store_dir) == expected
    assert sorted(report.drop("file_name").collect()) == [
        ("AAA", 2, 2, 3, True),
        ("BAD", 0, 0, 1, False),
    ]
    assert "no readable quote, among them that for 'BAD'" in caplog.text


def make_unreadable(path):
    if os.geteuid() != 0:
        path.write_text(SAMPLE_CSV_RESPONSE)
        path.chmod(0)
    elif WRITE_ONLY_FILE.exists():
        path.symlink_to(WRITE_ONLY_FILE)
    else:
        pytest.skip("every file is readable for this user")


def test_ingest_continues_after_file_read_error(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    write_panel_store(store_dir)
    files_before = read_files(store_dir)
    landing_dir.mkdir()
    (landing_dir / "AAA.csv").write_text(SAMPLE_CSV_RESPONSE)
    make_unreadable(landing_dir / "BBB.csv")
    report = ingest.ingest_responses(
        spark, landing_dir, store_dir, "2020-01-02", "2020-01-09"
    )
    assert dict(report.select("stock", "readable").collect()) == {
        "AAA": True,
        "BBB": False,
    }
    assert [
        name
        for name, text in read_files(store_dir).items()
        if text != files_before[name]
    ] == ["AAA.csv"]


@pytest.mark.parametrize(
    ("start", "end"), [(None, "2020-01-09"), ("2020-01-02", "9 Jan 2020")]
)
def test_ingest_rejects_invalid_dates_before_writing(spark, tmp_path, start, end):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        ingest.ingest_feed(
            create_panel_feed(spark),
            listings(spark, "AAA"),
            tmp_path / "store",
            start,
            end,
        )
    assert read_files(tmp_path) == {}


def test_refresh_continues_after_write_error_and_completes_on_restart(
    spark, tmp_path, tmp_path_factory, caplog
):
    existing_files = {
        f"{symbol}.csv": f"{make_vendor_line('2019-05-06', 1, 2)},{symbol},1\n"
        for symbol in ("AAA", "OTHER")
    }
    for name, text in existing_files.items():
        (tmp_path / name).write_text(text)
    original_mtime = (tmp_path / "OTHER.csv").stat().st_mtime_ns
    inputs = create_panel_feed(spark), listings(spark, "AAA", "BBB", "CCC", "OTHER")
    refresh_args = (
        *inputs,
        tmp_path,
        tmp_path_factory.mktemp("refresh"),
        "2020-01-01",
        "2020-02-01",
    )

    # Create a directory at the file's path to force a write failure.
    blocking_dir = tmp_path / "BBB.csv"
    blocking_dir.mkdir()
    ingest.refresh_quote_store(*refresh_args)
    assert "1 files could not be written, among them that for 'BBB'" in caplog.text
    written_contents = [
        (tmp_path / name).read_text() for name in ("AAA.csv", "CCC.csv")
    ]
    blocking_dir.rmdir()

    assert sorted(
        row[:4] for row in ingest.refresh_quote_store(*refresh_args).collect()
    ) == [
        ("AAA.csv", "replaced", 1, 5),
        ("BBB.csv", "created", None, 4),
        ("CCC.csv", "created", None, 4),
        ("OTHER.csv", "kept", 1, 1),
    ]
    assert written_contents == [
        (tmp_path / name).read_text() for name in ("AAA.csv", "CCC.csv")
    ]
    assert (tmp_path / "OTHER.csv").stat().st_mtime_ns == original_mtime


def response(fetch_id, symbol, *days):
    lines = (make_vendor_line(january(day), 1, 2) for day in days)
    return [
        dict(fetch_id=fetch_id, line_no=line_no, symbol=symbol, line=line)
        for line_no, line in enumerate(lines)
    ]


def test_refresh_with_same_paths_picks_up_feed_changes_after_interruption(
    spark, tmp_path, monkeypatch
):
    def refresh(rows):
        inputs = make_dataframe(spark, "feed_lines", rows), listings(spark, "AAA")
        result = ingest.refresh_quote_store(
            *inputs, tmp_path / "store", tmp_path / "out", "2020-01-01", "2020-02-01"
        )
        return result.first()[1:4]

    first_response = response(1, "AAA", 2)
    second_response = response(2, "AAA", 6, 3, 2)
    assert refresh(first_response) == ("created", None, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "_log_summary", stop_here)
        refresh(first_response + second_response[:2])
    assert refresh(first_response + second_response[:2]) == ("replaced", 1, 2)
    assert refresh(first_response + second_response) == ("replaced", 2, 3)


def test_ingest_handles_unusual_symbols_without_failing_or_colliding(
    spark, tmp_path, caplog
):
    storable_symbols = ["X,A", "X,B", "X%2CA", "株" * 29]
    oversized_symbol = "X" * 5000
    symbols = [*storable_symbols, oversized_symbol]
    feed = make_dataframe(
        spark,
        "feed_lines",
        [row for entry in enumerate(symbols) for row in response(*entry, 3, 2)],
    )
    inputs = feed, listings(spark, *symbols), scenarios(spark, whole=(100, 5))
    paths = tmp_path / "store", tmp_path / "out"
    result = comparison.run_feed_to_comparison(
        *inputs, *paths, "2020-01-01", "2020-02-01", trade_on="previous"
    )
    assert result.first().gross_value == approx(200)
    assert {
        row.stock for row in parse_stored_quotes(read_quotes(spark, paths[0])).collect()
    } == set(storable_symbols)
    report = VersionedTable(spark, paths[1] / "ingest_report").read()
    assert dict(report.select("stock", "quotes_written").collect()) == dict.fromkeys(
        storable_symbols, 2
    ) | {oversized_symbol: None}
    assert "2 symbols are stored percent-encoded" in caplog.text


def test_invalid_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path, caplog):
    store_dir = write_panel_store(tmp_path / "store")
    (tmp_path / "store" / "notes.csv").write_text(f"{HEADER}\nnot a quote\n")
    (tmp_path / "store" / "notes.txt").write_text("not even read\n")
    with pytest.raises(loading.InvalidQuoteLine, match="notes.csv"):
        loading.load_stored_bars(spark, store_dir, tmp_path, strict=True)
    assert not VersionedTable(spark, tmp_path / "bars").exists()

    assert loading.load_stored_bars(spark, store_dir, tmp_path).count() == 13
    assert VersionedTable(spark, tmp_path / "invalid_lines").read().collect() == [
        ("notes.csv", "not a quote")
    ]
    assert loading.read_bars(spark, store_dir).count() == 13
    assert "skipped 1 invalid lines" in caplog.text


@pytest.mark.parametrize("paths", [("", "out"), ("in", None)])
def test_comparison_requires_input_and_output_paths(spark, paths):
    with pytest.raises(ValueError, match="missing path"):
        comparison.run_comparison(
            scenarios(spark, whole=(100, 5)), *paths, trade_on="next"
        )


def test_restart_writes_only_missing_reports(spark, tmp_path, caplog, monkeypatch):
    store_dir = write_panel_store(tmp_path / "store")
    output_dir = tmp_path / "out"
    comparison.run_reports(
        scenarios(spark, first=(100, 5)), store_dir, output_dir, trade_on="previous"
    )
    completed_report = (output_dir / "result-first" / "report.txt").read_text()
    (output_dir / "result-second").mkdir()
    (output_dir / "result-second" / ".stopped.draft").write_text("Trading period")

    all_scenarios = scenarios(spark, first=(999, 5), second=(10, 3), broken=(10, 0))
    assert (
        comparison.run_reports(
            all_scenarios, store_dir, output_dir, trade_on="previous"
        ).count()
        == 16
    )
    assert (output_dir / "result-first" / "report.txt").read_text() == completed_report
    assert (
        "Total investment value : 20.0\n"
        in (output_dir / "result-second" / "report.txt").read_text()
    )
    assert "scenario 'broken' is rejected" in caplog.text

    monkeypatch.setattr(comparison, "read_bars", stop_here)
    assert (
        comparison.run_reports(
            all_scenarios, store_dir, output_dir, trade_on="previous"
        ).count()
        == 16
    )


def test_restart_skips_completed_ingest(spark, tmp_path, monkeypatch):
    def run_pipeline():
        inputs = (
            create_panel_feed(spark),
            listings(spark, "AAA", "BBB", "CCC"),
            scenarios(spark, whole=(100, 5)),
        )
        paths = tmp_path / "store", tmp_path / "out"
        return comparison.run_feed_to_comparison(
            *inputs, *paths, "2020-01-01", "2020-02-01", trade_on="previous"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(comparison, "run_comparison", stop_here)
        run_pipeline()
    monkeypatch.setattr(ingest, "ingest_feed", stop_here)
    assert run_pipeline().first().gross_value == approx(246.1)
    assert (
        len((tmp_path / "out" / "result-whole" / "report.txt").read_text().splitlines())
        == 8
    )


def read_latest_version(spark, path):
    return spark.read.parquet(VersionedTable(spark, path).live_versions()[-1].folder)


def test_bar_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    bars = read_table(spark, awkward_dir, "daily_bars")
    updates = read_table(spark, awkward_dir, "bar_updates")
    single_batch_result = maintenance.upsert_daily_bars(
        bars, updates, tmp_path / "once"
    ).toArrow()
    folder_snapshots = []
    for batch in (
        updates.filter("update_id >= 300"),
        updates.filter("update_id < 300"),
        updates,
    ):
        result = maintenance.upsert_daily_bars(bars, batch, tmp_path)
        folder_snapshots.append(MonthlyTable(spark, tmp_path / "bars").folders())
    assert_same_table(result.toArrow(), single_batch_result)
    assert folder_snapshots[-1] == folder_snapshots[-2]

    ignored_ids = [
        row.update_id
        for row in VersionedTable(spark, tmp_path / "ignored_updates", ["update_id"])
        .read()
        .collect()
    ]
    assert len(ignored_ids) == len(set(ignored_ids)) > 0
    assert not set(ignored_ids) & set(single_batch_result["update_id"].to_pylist())


def test_single_date_upsert_reads_and_rewrites_one_monthly_partition(spark, tmp_path):
    bars = make_dataframe(
        spark,
        "daily_bars",
        make_bar_rows([(date(2020, month, 3), "AAA", 1, 2) for month in (1, 2, 3)]),
    )
    maintenance.upsert_daily_bars(
        bars, make_dataframe(spark, "bar_updates", []), tmp_path
    )
    folders_before = MonthlyTable(spark, tmp_path / "bars").folders()
    unaffected_files = (
        file
        for month in ("2020-01", "2020-03")
        for file in Path(folders_before[month]).glob("part-*")
    )
    file_backups = {file: file.read_bytes() for file in unaffected_files}
    # Temporarily corrupt the other monthly partitions so the merge fails if it reads them.
    for file in file_backups:
        file.write_text("not Parquet")
    update = dict(
        update_id=1,
        symbol="AAA",
        trade_date=date(2020, 2, 3),
        open_price=1,
        adj_close=7,
    )
    maintenance.upsert_daily_bars(
        bars, make_dataframe(spark, "bar_updates", [update]), tmp_path
    )
    for file, content in file_backups.items():
        file.write_bytes(content)

    table = MonthlyTable(spark, tmp_path / "bars")
    assert [
        month
        for month, folder in table.folders().items()
        if folder != folders_before[month]
    ] == ["2020-02"]
    assert [row.adj_close for row in table.read().orderBy("trade_date").collect()] == [
        2,
        7,
        2,
    ]


def test_quote_history_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    stored_lines, feed, symbol_listings = (
        read_table(spark, awkward_dir, name)
        for name in ("stored_lines", "feed_lines", "listings")
    )
    single_batch_result = maintenance.merge_quote_history(
        stored_lines, feed, symbol_listings, tmp_path / "once"
    ).toArrow()
    folder_snapshots = []
    for batch in (feed.filter("fetch_id >= 30"), feed.filter("fetch_id < 30"), feed):
        result = maintenance.merge_quote_history(
            stored_lines, batch, symbol_listings, tmp_path
        )
        folder_snapshots.append(
            MonthlyTable(spark, tmp_path / "quote_history").folders()
        )
    assert_same_table(result.toArrow(), single_batch_result)
    assert folder_snapshots[-1] == folder_snapshots[-2]


def test_ledger_is_rewritten_only_around_updated_dates(spark, tmp_path):
    bars = make_dataframe(spark, "daily_bars", make_panel_rows())
    tombstones = [
        dict(update_id=index, symbol=symbol, trade_date=january(6))
        for index, symbol in enumerate(["AAA", "BBB", "CCC"])
    ]
    for _ in range(2):
        ledger = maintenance.update_backtest_ledger(
            bars, make_dataframe(spark, "bar_updates", tombstones), tmp_path, 100
        )
        values = {
            row.trade_date.day: (row.gross_value, row.gross_before)
            for row in ledger.collect()
        }
        assert values == {
            3: approx((100.5, 100.5)),
            7: approx((22, 0)),
            8: approx((52.5, 52.5)),
        }
        assert {
            row.trade_date.day
            for row in read_latest_version(spark, tmp_path / "ledger").collect()
        } <= {6, 7}


def test_export_is_sorted_newest_first_across_part_files(spark, awkward_dir, tmp_path):
    exported = exports.export_newest_first(
        read_table(spark, awkward_dir, "daily_bars"), tmp_path
    )
    files = sorted(tmp_path.glob("newest_first/*/part-*"))
    rows = [row for file in files for row in spark.read.parquet(str(file)).collect()]
    assert len(files) > 1
    assert [row.trade_date for row in rows] == sorted(
        (row.trade_date for row in rows), reverse=True
    )
    assert [row.bar_id for row in rows] == [
        row.bar_id for row in exported.orderBy("sort_position").collect()
    ]


def test_external_reader_sees_only_latest_edition_after_publish_retry(
    spark, tmp_path, monkeypatch
):
    def publish(edition, close_by_month):
        prices = [
            (date(2020, month, 3), symbol, 1, close)
            for month, close in close_by_month.items()
            for symbol in "ABC"
        ]
        return publishing.publish_bars(
            make_dataframe(spark, "daily_bars", make_bar_rows(prices)),
            tmp_path,
            edition,
        )

    monkeypatch.setattr(published_months, "ROWS_PER_FILE", 2)
    publish(1, {1: 2, 2: 2, 3: 2})
    original_mtimes = [
        file.stat().st_mtime_ns for file in sorted(tmp_path.glob("2020-01/part-*"))
    ]
    # Create a file at a monthly partition's path so publishing the next edition fails.
    (tmp_path / "2020-04").touch()
    with pytest.raises(Exception, match="2020-04"):
        publish(2, {1: 2, 2: 5, 4: 7})
    assert (tmp_path / "_EDITION").read_text() == "2 incomplete\n"
    (tmp_path / "2020-04").unlink()

    assert sorted(
        row.adj_close_total for row in publish(2, {1: 2, 2: 5, 4: 7}).collect()
    ) == [6, 15, 21]
    assert sorted(
        pyarrow.dataset.dataset(tmp_path).to_table()["adj_close"].to_pylist()
    ) == sorted([2, 5, 7] * 3)
    assert (tmp_path / "_EDITION").read_text() == "2 complete\n"
    assert [
        file.stat().st_mtime_ns for file in sorted(tmp_path.glob("2020-01/part-*"))
    ] == original_mtimes
