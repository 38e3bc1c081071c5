"""Helpers for building small input tables from inline test rows."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions.draws import POISSON_THRESHOLDS
from marketframe.sources.tables import SCHEMAS

# Open and adjusted close by day of January 2020. Covers a weekend, a day without gainers, a flat bar and two gaps.
PANEL = {
    2: {"AAA": (100, 103), "BBB": (50, 51), "CCC": (20, 19)},
    3: {"AAA": (100, 98), "BBB": (50, 54), "CCC": (20, 21)},
    6: {"AAA": (100, 99), "BBB": (50, 50), "CCC": (20, 18)},
    7: {"AAA": (100, 102), "CCC": (20, 22)},
    8: {"AAA": (100, 105), "BBB": (50, 55)},
}


def january(day: int) -> date:
    return date(2020, 1, day)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of an input table. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def make_bar_rows(prices: list[tuple[date, str, float, float]]) -> list[dict]:
    """Build ``daily_bars`` rows from (date, symbol, open, close) tuples, assigning ``bar_id`` in input order."""
    return [
        dict(
            bar_id=index,
            trade_date=day,
            symbol=symbol,
            open_price=open_price,
            close_price=close,
            adj_close=close,
        )
        for index, (day, symbol, open_price, close) in enumerate(prices)
    ]


def make_panel_rows() -> list[dict]:
    return make_bar_rows(
        [
            (january(day), symbol, *prices)
            for day, bars in PANEL.items()
            for symbol, prices in bars.items()
        ]
    )


def scenarios(
    spark: SparkSession, **limits_and_windows: tuple[float, int]
) -> DataFrame:
    rows = [
        dict(scenario_id=name, daily_limit=limit, trading_window=window)
        for name, (limit, window) in limits_and_windows.items()
    ]
    return make_dataframe(spark, "scenarios", rows)


def listings(spark: SparkSession, *symbols: str) -> DataFrame:
    return make_dataframe(
        spark, "listings", [dict(symbol=symbol) for symbol in symbols]
    )


def make_vendor_line(day: object, open_price: object, close: object) -> str:
    return f"{day},{open_price},0,0,0,{close},1000,0,1"


def reference_draw(*parts: object) -> int:
    return int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:8], 16)


def reference_bootstrap_weight(seed: int, replicate: int, day: date) -> int:
    return bisect_right(POISSON_THRESHOLDS, reference_draw(seed, replicate, day))


def write_panel_store(store_dir: Path) -> str:
    """Write ``PANEL`` as a quote store with one CSV file per symbol and return its path."""
    store_dir.mkdir()
    for row in make_panel_rows():
        with open(store_dir / f"{row['symbol']}.csv", "a") as file:
            print(
                make_vendor_line(
                    row["trade_date"], row["open_price"], row["adj_close"]
                ),
                row["symbol"],
                0,
                sep=",",
                file=file,
            )
    return str(store_dir)
