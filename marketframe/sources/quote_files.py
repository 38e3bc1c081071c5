"""Readers and writers for raw vendor responses and the store of validated ``SYMBOL.csv`` quote files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.text import escape_field
from marketframe.sources.text_files import (
    read_text_files,
    require_written,
    find_unreadable_files,
    write_text_files,
)

# The fields of a vendor line, in order. A stored line adds two more.
VENDOR_FIELDS = (
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "adjusted_close",
    "volume",
    "dividend_amount",
    "split_coefficient",
)
STORED_FIELDS = (*VENDOR_FIELDS, "stock", "change")

# Files that are only read back are split into parts of this many lines, so no single task writes a huge file.
LINES_PER_PART = 100_000

# A file named just ".csv" is stored with its dot escaped; otherwise Spark would treat it as hidden.
CSV_GLOB = "{*.csv,%2Ecsv}"
SYMBOL_FROM_FILE_NAME_EXPR = "left(file_name, length(file_name) - length('.csv'))"


def land_responses(
    responses: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PART
) -> DataFrame:
    """Write one response per symbol (``symbol``, ``line_no``, ``line``) as text files named ``SYMBOL.csv``.

    Returns the ``symbol`` of each response that could not be written.
    """
    lines = responses.selectExpr(
        "symbol || '.csv' AS file_name", "line_no", "coalesce(line, '') AS line"
    )
    failed_files = _write_file_parts(lines, folder, lines_per_piece).filter(
        "failure IS NOT NULL"
    )
    return failed_files.selectExpr(f"{SYMBOL_FROM_FILE_NAME_EXPR} AS symbol")


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int | None = LINES_PER_PART
) -> None:
    """Reconstruct files from a table of ``file_name``, ``line_no`` and ``line``.

    Each part keeps the original file name and is written to a numbered subdirectory. If ``lines_per_piece``
    is None, files are written unsplit directly into ``folder``, as required for a store that will be refreshed.
    """
    require_written(_write_file_parts(lines, folder, lines_per_piece))


def read_raw_quotes(
    spark: SparkSession, folder: str, *, skip_unreadable: bool = False
) -> DataFrame:
    """Read raw responses as ``symbol`` (derived from the file name), ``section``, ``position`` and ``line``."""
    return read_text_files(
        spark, folder, CSV_GLOB, skip_unreadable=skip_unreadable
    ).selectExpr(
        f"{SYMBOL_FROM_FILE_NAME_EXPR} AS symbol",
        "struct(subfolder, section) AS section",
        "position",
        "line",
    )


def find_unreadable_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``symbol`` of each raw response that cannot be read in full."""
    return find_unreadable_files(spark, folder, CSV_GLOB).selectExpr(
        f"{SYMBOL_FROM_FILE_NAME_EXPR} AS symbol"
    )


def write_quotes(
    quotes: DataFrame, folder: str, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``<stock>.csv`` for each stock in ``quotes`` with a header followed by its quotes in order.

    A row with a null ``quote_line`` only ensures that its stock's file is created. Files of other stocks
    are unchanged. Commas in a stock symbol are escaped as ``%2C``, so it remains a single, unambiguous field.
    Returns ``stock``, ``file_name``, ``quotes_written``, a count for each of ``flag_cols``, and ``failure``.
    """
    lines = quotes.withColumn("stock_field", escape_field(F.col("stock"))).selectExpr(
        "'' AS subfolder",
        "stock || '.csv' AS file_name",
        "section",
        "position",
        "concat(quote_line, ',', stock_field, ',', string(price_change)) AS line",
        *flag_cols,
    )
    write_results = write_text_files(
        lines, folder, header=",".join(STORED_FIELDS), tallies=flag_cols
    )
    count_exprs = "line_count AS quotes_written", *flag_cols
    return write_results.selectExpr(
        f"{SYMBOL_FROM_FILE_NAME_EXPR} AS stock", "file_name", *count_exprs, "failure"
    )


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.csv`` files under ``folder`` into one DataFrame of ``file_name`` and ``line``."""
    return read_text_files(spark, folder, CSV_GLOB).select("file_name", "line")


def _write_file_parts(
    lines: DataFrame, folder: str, lines_per_piece: int | None
) -> DataFrame:
    part_expr = (
        f"lpad(greatest(line_no, 0) div {lines_per_piece}, 19, '0')"
        if lines_per_piece
        else "''"
    )
    part_lines = lines.selectExpr(
        "*", f"{part_expr} AS subfolder", "0 AS section", "line_no AS position"
    )
    return write_text_files(
        part_lines.filter("file_name != ''"), folder, bounded=bool(lines_per_piece)
    )
