"""Parsing, validation, filtering and enrichment of text lines into quotes and bars."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_date, parse_iso_date, years_before
from marketframe.functions.prices import all_finite, is_valid_bar
from marketframe.functions.text import (
    decimal_number,
    first_field,
    split_fields,
    unescape_field,
)
from marketframe.operators.partitioning import lookup_join
from marketframe.sources.quote_files import STORED_FIELDS, VENDOR_FIELDS

BAR_COLUMNS = ("trade_date", "symbol", "open_price", "adj_close")


def get_field(name: str) -> Column:
    """Return a field of a parsed line by its header name, or null if the line has too few fields."""
    return F.expr(f"get(fields, {STORED_FIELDS.index(name)})")


def parse_lines(lines: DataFrame, close_field: str = "adjusted_close") -> DataFrame:
    """Split each vendor or stored ``line`` and cast the fields used by the analytics.

    Adds ``fields``, ``field_count``, ``is_header``, ``trade_date``, ``open_price``, ``adj_close``
    and ``stock``. Unparseable values become null, and no line is dropped. Pass ``close_field='close'``
    to use the unadjusted close instead of the adjusted one.
    """
    parsed = F.struct(
        F.expr("if(fields = array(''), 0, size(fields)) AS field_count"),
        (get_field("timestamp") == "timestamp").alias("is_header"),
        parse_iso_date(get_field("timestamp")).alias("trade_date"),
        decimal_number(get_field("open")).alias("open_price"),
        decimal_number(get_field(close_field)).alias("adj_close"),
        get_field("stock").alias("stock"),
    )
    # The generator blocks predicate pushdown. With a plain projection, each filter would parse the line again.
    return lines.withColumn("fields", split_fields("line")).select(
        "*", F.inline(F.array(parsed))
    )


def has_vendor_layout() -> Column:
    """True for a parsed line with exactly the vendor's nine fields."""
    return F.expr(f"field_count = {len(VENDOR_FIELDS)}")


def is_quote() -> Column:
    """True for a parsed vendor line with nine fields, a valid date and two finite prices of any sign."""
    return (
        has_vendor_layout()
        & F.expr("trade_date IS NOT NULL")
        & all_finite("open_price", "adj_close")
    )


def is_stored_bar() -> Column:
    """True for a parsed stored line with a valid date, a non-empty symbol and valid prices."""
    return (
        F.expr("trade_date IS NOT NULL AND coalesce(stock, '') != ''") & is_valid_bar()
    )


def is_invalid_line() -> Column:
    """True for a parsed stored line that is neither a bar nor a header."""
    return ~(is_stored_bar() | F.col("is_header"))


def is_strictly_between(start: date | str, end: date | str) -> Column:
    """True if ``trade_date`` is after ``start`` and before ``end``."""
    return F.expr(
        f"trade_date > DATE '{parse_date(start)}' AND trade_date < DATE '{parse_date(end)}'"
    )


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Keep the vendor lines with exactly nine fields, headers included."""
    return lines.filter(F.size(split_fields("line")) == len(VENDOR_FIELDS))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Remove header lines wherever they appear, not only at the top of a file."""
    return lines.filter(~first_field("line").eqNullSafe(VENDOR_FIELDS[0]))


def parse_vendor_quotes(lines: DataFrame) -> DataFrame:
    """Parse vendor lines and keep the valid quotes."""
    return parse_lines(lines).filter(is_quote())


def select_symbols(df: DataFrame, symbols: DataFrame | Collection[str]) -> DataFrame:
    """Keep the rows whose ``symbol`` has an exact match in a collection or in a DataFrame's ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return lookup_join(df, symbols.select("symbol"), ["symbol"], "left_semi")
    return df.filter(F.col("symbol").isin(list(symbols)))


def filter_date_range(df: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Keep the rows dated between ``start`` and ``end``. Both bounds are exclusive."""
    return df.filter(is_strictly_between(start, end))


def filter_lookback_years(df: DataFrame, as_of: date | str, years: int) -> DataFrame:
    """Keep the rows from the ``years`` calendar years before ``as_of``. Both bounds are exclusive."""
    trade_date = F.col("trade_date")
    return df.filter(
        (trade_date > years_before(as_of, years))
        & (trade_date < F.lit(parse_date(as_of)))
    )


def enrich_quotes(parsed: DataFrame, keep: Column | None = None) -> DataFrame:
    """Add ``stock``, ``quote_line`` and ``price_change`` to parsed vendor lines for storage.

    The nine fields pass through unchanged. The price change is the adjusted close minus the open in
    32-bit floats, to match the file format; analytics recompute it in doubles. Lines that fail ``keep``
    are retained with a null ``quote_line``.
    """
    quote_line = F.array_join("fields", ",")
    return parsed.withColumns(
        {
            "stock": F.col("symbol"),
            "quote_line": quote_line if keep is None else F.when(keep, quote_line),
            "price_change": get_field("adjusted_close").try_cast("float")
            - get_field("open").try_cast("float"),
        }
    )


def parse_stored_quotes(lines: DataFrame) -> DataFrame:
    """Parse lines written during ingestion into ``stock``, ``trade_date``, ``quote_line`` and ``price_change``."""
    split_lines = drop_headers(lines).selectExpr(
        "line",
        f"substring_index(line, ',', {len(VENDOR_FIELDS)}) AS quote_line",
        "substring_index(line, ',', -1) AS change",
    )
    escaped_symbol = "substr(line, length(quote_line) + 2, length(line) - length(quote_line) - length(change) - 2)"
    return split_lines.select(
        unescape_field(F.expr(escaped_symbol)).alias("stock"),
        parse_iso_date(first_field("line")).alias("trade_date"),
        "quote_line",
        F.expr("try_cast(change AS FLOAT) AS price_change"),
    )


def to_bars(
    parsed: DataFrame, *extra_columns: str, on_invalid: str = "drop"
) -> DataFrame:
    """Project parsed stored lines to typed bars and any ``extra_columns``. Duplicate bars are retained.

    Headers are skipped. Invalid lines are dropped, or fail the job if ``on_invalid`` is ``'fail'``.
    """
    if on_invalid not in ("drop", "fail"):
        raise ValueError(f"on_invalid must be 'drop' or 'fail', got {on_invalid!r}")
    keep = is_stored_bar()
    if on_invalid == "fail":
        keep = F.when(
            is_invalid_line(), F.expr("raise_error('invalid quote line: ' || line)")
        ).otherwise(keep)
    return parsed.filter(keep).selectExpr(
        "trade_date", "stock AS symbol", "open_price", "adj_close", *extra_columns
    )


def parse_archived_bars(stored_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse bars directly from a table of stored lines. Only lines from ``*.csv`` files are included."""
    return to_bars(
        parse_lines(stored_lines.filter("endswith(file_name, '.csv')")), *extra_columns
    )


def get_file_date_ranges(lines: DataFrame) -> DataFrame:
    """Return the number of lines starting with a valid date, and the earliest and latest date, per ``file_name``."""
    line_dates = lines.select(
        "file_name", parse_iso_date(first_field("line")).alias("day")
    )
    return line_dates.groupBy("file_name").agg(
        F.expr("count(day) AS dated_lines"),
        F.expr("min(day) AS first_date"),
        F.expr("max(day) AS last_date"),
    )
