"""Input table schemas and readers. Schemas are never inferred, in batch or streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feed_lines": "fetch_id BIGINT, line_no BIGINT, symbol STRING, received_at TIMESTAMP, line STRING",
    "fetch_log": (
        "fetch_id BIGINT, symbol STRING, requested_at TIMESTAMP, http_status INT, content_length BIGINT,"
        " failure STRUCT<kind: STRING, detail: STRING>"
    ),
    "stored_lines": "file_name STRING, line_no BIGINT, line STRING",
    "daily_bars": (
        "bar_id BIGINT, symbol STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE,"
        " close_price DOUBLE, adj_close DOUBLE, volume BIGINT, dividend_amount DOUBLE, split_coefficient DOUBLE"
    ),
    "bar_updates": (
        "update_id BIGINT, symbol STRING, trade_date DATE, open_price DOUBLE, adj_close DOUBLE, volume BIGINT,"
        " sent_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "listings": "symbol STRING, company STRING, sector STRING, industry STRING",
    "portfolios": "portfolio_id BIGINT, symbols ARRAY<STRING>, fund DOUBLE, start_date DATE, end_date DATE",
    "scenarios": "scenario_id STRING, daily_limit DOUBLE, trading_window INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a (partitioned) directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Read backtest scenarios from Parquet, or from a hand-written ``.csv`` (with header) or ``.json`` file."""
    reader = spark.read.schema(SCHEMAS["scenarios"]).option("mode", "FAILFAST")
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False)
    if path.endswith(".json"):
        return reader.json(path, multiLine=True)
    return reader.parquet(path)
