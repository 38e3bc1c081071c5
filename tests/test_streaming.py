"""Test streaming jobs, including recovery from a failure after a micro-batch is written but before Spark commits it."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from marketframe.plans.catalog import get_all_queries, load_duckdb_sql
from marketframe.plans.defaults import DAILY_LIMIT, INGEST_START, REFRESH_END
from marketframe.sources.tables import read_table
from marketframe.sources.versioned_table import VersionedTable
from marketframe.streaming import bars, feed
from marketframe.streaming.job import read_stream, replay
from tests.awkward_tables import make_edge_case_tables
from tests.building import make_dataframe, january, write_table
from tests.comparing import assert_same_table, run_duckdb

STREAMING_TABLES = ("feed_lines", "fetch_log", "bar_updates")

# Job factories. Each takes a function that loads a table by name, and an output directory.
JOBS = {
    "stream_ingest_quotes": lambda load_table, output_dir: feed.stream_quote_ingest(
        load_table("feed_lines"),
        load_table("listings"),
        output_dir,
        INGEST_START,
        REFRESH_END,
    ),
    "stream_request_timeouts": lambda load_table, output_dir: feed.request_timeouts(
        load_table("fetch_log"), load_table("feed_lines"), output_dir
    ),
    "stream_current_bars": lambda load_table, output_dir: bars.current_bars(
        load_table("bar_updates"), output_dir
    ),
    "stream_daily_signals": lambda load_table, output_dir: bars.daily_signals(
        load_table("bar_updates"), load_table("listings"), output_dir, DAILY_LIMIT
    ),
    "stream_running_backtest": lambda load_table, output_dir: bars.stream_backtest_ledger(
        load_table("bar_updates"), output_dir, DAILY_LIMIT
    ),
    "stream_update_lateness": lambda load_table, output_dir: bars.update_lateness(
        load_table("bar_updates"), output_dir
    ),
    "stream_portfolio_loss_alerts": lambda load_table, output_dir: bars.portfolio_loss_alerts(
        load_table("bar_updates"), load_table("portfolios"), output_dir
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward_dir, tmp_path, name):
    rows_by_table = make_edge_case_tables()

    def write_input_batch(batch_index):
        for source in STREAMING_TABLES:
            write_table(
                tmp_path / source / f"{batch_index}.parquet",
                source,
                rows_by_table[source][batch_index::2],
            )

    def load_table(source):
        if source in STREAMING_TABLES:
            return read_stream(spark, tmp_path / source, source, files_per_batch=1)
        return read_table(spark, awkward_dir, source)

    def apply_then_fail(batch):
        job.apply_batch(batch)
        raise InterruptedError("stopped by the test")

    write_input_batch(0)
    job = JOBS[name](load_table, tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, apply_batch=apply_then_fail).catch_up()
    write_input_batch(1)
    result = JOBS[name](load_table, tmp_path / "out").catch_up()
    assert_same_table(
        result.toArrow(),
        run_duckdb(load_duckdb_sql(get_all_queries()[name]), awkward_dir),
    )


def test_replay_runs_in_multiple_micro_batches(spark, awkward_dir, tmp_path):
    updates = read_table(spark, awkward_dir, "bar_updates")
    query = bars.current_bars(
        replay(updates, "bar_updates", str(tmp_path / "in")), tmp_path / "out"
    ).start()
    query.awaitTermination()
    batch_row_counts = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_row_counts) >= 3
    assert sum(batch_row_counts) == updates.count()


@pytest.mark.parametrize("job", [bars.update_lateness, bars.current_bars])
def test_late_updates_are_not_dropped(spark, tmp_path, job):
    def process_update(update_id, day):
        timestamp = datetime(2020, 1, day, tzinfo=UTC)
        row = dict(
            update_id=update_id,
            symbol="AAA",
            trade_date=january(day),
            sent_at=timestamp,
            received_at=timestamp,
        )
        write_table(
            tmp_path / "in" / f"{update_id}.parquet",
            "bar_updates",
            [row | dict(open_price=1, adj_close=2)],
        )
        stream = read_stream(spark, tmp_path / "in", "bar_updates")
        return job(stream, tmp_path / "out").catch_up().count()

    assert [
        process_update(update_id, day) for update_id, day in enumerate([20, 19, 2])
    ] == [1, 2, 3]


def test_alerts_refresh_only_for_portfolios_holding_updated_symbol(spark, tmp_path):
    portfolio_fields = dict(fund=100.0, start_date=january(1), end_date=january(9))
    portfolio_rows = [
        dict(portfolio_id=i, symbols=[symbol], **portfolio_fields)
        for i, symbol in enumerate(["AAA", "BBB"])
    ]

    def process_update(update_id, symbol, close):
        row = dict(
            update_id=update_id,
            symbol=symbol,
            trade_date=january(2),
            open_price=10,
            adj_close=close,
        )
        write_table(tmp_path / "in" / f"{update_id}.parquet", "bar_updates", [row])
        stream = read_stream(spark, tmp_path / "in", "bar_updates")
        alerts = bars.portfolio_loss_alerts(
            stream, make_dataframe(spark, "portfolios", portfolio_rows), tmp_path
        ).catch_up()
        latest_version_df = spark.read.parquet(
            VersionedTable(spark, tmp_path / "alerts").live_versions()[-1].folder
        )
        return [
            sorted(row.portfolio_id for row in df.collect())
            for df in (alerts, latest_version_df)
        ]

    assert process_update(1, "AAA", 5) == [[0], [0]]
    assert process_update(2, "BBB", 5) == [[0, 1], [1]]
    assert process_update(3, "AAA", 11) == [[1], [0]]
