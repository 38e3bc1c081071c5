"""Tests for named text files, versioned tables and the shared scratch directory."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketframe.session import changed_settings
from marketframe.sources import text_files, versioned_table, versions
from marketframe.sources.quote_files import (
    land_responses,
    read_raw_quotes,
    restore_files,
    write_quotes,
)
from marketframe.sources.scratch import shared_folder
from marketframe.sources.tables import read_scenarios
from marketframe.sources.versioned_table import VersionedTable
from tests.building import make_dataframe


@pytest.fixture
def batch_sizes(spark, tmp_path, monkeypatch):
    """Return a function that lists the size in bytes of each Arrow batch that tasks ``received`` or ``returned``."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_sizes(batches, direction):
        for batch in batches:
            with open(tmp_path / direction, "a") as file:
                print(batch.nbytes, file=file)
            yield batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: record_sizes(
                func(record_sizes(batches, "received")), "returned"
            ),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return lambda direction: [
        int(size) for size in (tmp_path / direction).read_text().split()
    ]


def create_key_value_df(spark, **values):
    return make_dataframe(
        spark,
        "listings",
        [dict(symbol=key, sector=value) for key, value in values.items()],
    ).select("symbol", "sector")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_special_symbols_round_trip_without_path_traversal(spark, tmp_path):
    symbols = [
        "..",
        "../up",
        "/root",
        "_hidden",
        ".hidden",
        "a b+c",
        "%41",
        "x:y",
        "[*]{?}",
        "株",
        "",
        "pad ",
        "\ufeff",
    ]
    symbols += [
        "株" * 29,
        "株" * 100,
        "._" * 300,
        "+/+",
        *("x" * length for length in (236, 237, 477)),
    ]
    landing_dir = tmp_path / "with space"
    land_responses(
        make_dataframe(
            spark,
            "feed_lines",
            [dict(symbol=symbol, line_no=0, line=symbol) for symbol in symbols],
        ),
        landing_dir,
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert {
        row.symbol: row.line for row in read_raw_quotes(spark, landing_dir).collect()
    } == dict(zip(symbols, symbols))


def test_line_order_is_preserved_across_chunks_and_input_splits(spark, tmp_path):
    lines = (
        spark.range(3000)
        .selectExpr("'AAA' AS symbol", "id AS line_no", "string(id) AS line")
        .repartition(3)
    )
    land_responses(lines, tmp_path, lines_per_piece=250)
    assert len(list(tmp_path.glob("*/AAA.csv"))) == 12
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = read_raw_quotes(spark, tmp_path).orderBy("section", "position").collect()
    assert [row.line for row in rows] == [str(line_no) for line_no in range(3000)]


def test_large_file_is_restored_in_order_without_duplicates(spark, tmp_path):
    lines = spark.range(-1500, 4000).selectExpr(
        "'AAA.csv' AS file_name", "id AS line_no", "string(id) AS line"
    )
    restore_files(lines.union(lines).repartition(5), tmp_path, lines_per_piece=None)
    assert (tmp_path / "AAA.csv").read_text() == "".join(
        f"{line_no}\n" for line_no in range(-1500, 4000)
    )


def test_table_applies_upserts_and_deletes_and_retains_original_version(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, ["symbol"]).replace(
        create_key_value_df(spark, a="1", b="1", c="1")
    )
    table.upsert(create_key_value_df(spark, b="2", d="2")).append(
        create_key_value_df(spark, e="3")
    )
    table.replace_where(
        F.col("symbol").between("b", "d"), create_key_value_df(spark, c="4")
    ).upsert(create_key_value_df(spark, d="5"))
    reopened = VersionedTable(spark, tmp_path)
    assert content(reopened) == [("a", "1"), ("c", "4"), ("d", "5"), ("e", "3")]
    assert reopened.read_original().count() == 3


def test_uncommitted_write_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["symbol"]).replace(
        create_key_value_df(spark, a="1")
    )
    create_key_value_df(spark, a="lost").write.parquet(str(tmp_path / "v0000000002"))
    assert content(table) == [("a", "1")]
    assert content(table.upsert(create_key_value_df(spark, b="2"))) == [
        ("a", "1"),
        ("b", "2"),
    ]


def test_upsert_compaction_does_not_rewrite_table_or_restore_deleted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "FOLD_COUNT", 2)
    table = VersionedTable(spark, tmp_path, ["symbol"]).replace(
        create_key_value_df(spark, a="0", z="0")
    )
    table.replace_where(F.col("symbol") == "z", create_key_value_df(spark))
    for values in (dict(b="1"), dict(b="2"), dict(c="3"), dict(c="4")):
        table.upsert(create_key_value_df(spark, **values))
    assert [version[1:3] for version in table.live_versions()] == [
        ("full", 0),
        ("upsert", 2),
        ("upsert", 0),
    ]
    assert content(table) == [("a", "0"), ("b", "2"), ("c", "4")]


def test_append_compaction_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned_table, "FOLD_COUNT", 2)
    table = VersionedTable(spark, tmp_path)
    for key in "abcdef":
        table.append(create_key_value_df(spark, **{key: "1"}))
    assert len(table.live_versions()) == 2
    assert content(table) == [(key, "1") for key in "abcdef"]


@pytest.mark.parametrize("kind", ["append", "upsert"])
@pytest.mark.parametrize("level", [1, 2])
@pytest.mark.parametrize("moment", ["start", "finish"])
def test_failure_before_or_during_compaction_preserves_data(
    spark, tmp_path, monkeypatch, kind, level, moment
):
    monkeypatch.setattr(versioned_table, "FOLD_COUNT", 2)
    # Version 3 is the first level-1 compaction, and version 7 is the first level-2 compaction.
    call_counter = count(1)
    original_method = getattr(versions.VersionLog, moment)

    def fail_once(*args):
        if next(call_counter) == {1: 3, 2: 7}[level]:
            raise InterruptedError
        return original_method(*args)

    monkeypatch.setattr(versions.VersionLog, moment, fail_once)
    expected, failure_count = {}, 0
    for i in range(6):
        table = VersionedTable(spark, tmp_path, ["symbol"])
        values = {f"new{i}": "1"}
        try:
            if kind == "append":
                expected |= values
                table.append(create_key_value_df(spark, **values))
            else:
                values["corrected"] = str(i)
                expected = {
                    key: value
                    for key, value in expected.items()
                    if key != f"new{i - 4}"
                } | values
                table.replace_where(
                    F.col("symbol") == f"new{i - 4}",
                    create_key_value_df(spark, **values),
                )
        except InterruptedError:
            failure_count += 1
        if failure_count:
            assert content(VersionedTable(spark, tmp_path)) == sorted(expected.items())
    assert failure_count == 1 and len(table.live_versions()) <= 2


def test_table_lists_versions_once_and_detects_later_writes(
    spark, tmp_path, monkeypatch
):
    writer = VersionedTable(spark, tmp_path).append(create_key_value_df(spark, a="1"))
    reader = VersionedTable(spark, tmp_path)
    assert content(reader) == [("a", "1")]
    monkeypatch.delattr(versions, "list_names")
    writer.append(create_key_value_df(spark, b="2"))
    assert content(reader) == [("a", "1"), ("b", "2")]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "nothing").read()


def create_mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            create_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_cluster_session({}))


def test_reads_scenarios_from_csv_and_json(spark, tmp_path):
    example_path = Path(__file__).parents[1] / "examples" / "scenarios.csv"
    assert read_scenarios(spark, str(example_path)).collect() == [
        ("1", 35, 1000),
        ("2", 10, 400),
    ]
    (tmp_path / "own.json").write_text(
        '[\n{"scenario_id": "x", "daily_limit": 5, "trading_window": 20}\n]'
    )
    assert read_scenarios(spark, str(tmp_path / "own.json")).collect() == [("x", 5, 20)]


def test_large_response_is_passed_to_writer_in_small_batches(
    spark, tmp_path, batch_sizes
):
    lines = spark.range(20_000).selectExpr(
        "'AAA' AS symbol", "id AS line_no", "lpad(id, 499, '0') AS line"
    )
    assert land_responses(lines, str(tmp_path / "landing")).isEmpty()
    [output_file] = (tmp_path / "landing").rglob("AAA.csv")
    assert list(map(int, output_file.read_text().split())) == list(range(20_000))
    assert max(batch_sizes("received")) < 2 * 2**20


def test_writer_reports_files_incrementally(spark, tmp_path, batch_sizes, monkeypatch):
    monkeypatch.setattr(text_files, "FILES_PER_REPORT", 5, raising=False)
    columns = (
        "string(id) AS stock",
        "0 AS section",
        "0 AS position",
        "'line' AS quote_line",
        "1F AS price_change",
    )
    report = write_quotes(
        spark.range(400).selectExpr(*columns), str(tmp_path / "store")
    ).collect()
    assert sorted((int(row.stock), row.quotes_written) for row in report) == [
        (i, 1) for i in range(400)
    ]
    assert max(batch_sizes("returned")) < 500
