"""Tests for parsing and filtering quote lines. The malformed lines are synthetic test data."""

from __future__ import annotations

import re
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_date, parse_period, years_before
from marketframe.functions.text import decimal_number
from marketframe.operators import quotes
from marketframe.operators.feed import quote_revisions, get_quotes_as_of
from tests.building import make_dataframe, january, make_panel_rows, make_vendor_line


def parse_quote_lines(spark, *lines, **options):
    return quotes.parse_lines(
        make_dataframe(spark, "stored_lines", [dict(line=line) for line in lines]),
        **options,
    )


def test_parse_date_accepts_strings_and_dates():
    assert (
        parse_date("2019-10-10") == parse_date(date(2019, 10, 10)) == date(2019, 10, 10)
    )


@pytest.mark.parametrize(
    "value",
    [None, "", "2019-02-30", "2019-2-3", "20191010", "2019-W41-4", "2019-10-10\n"],
)
def test_parse_date_rejects_malformed_input(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_parse_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="must lie before"):
        parse_period("2020-01-09", "2020-01-02")


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        ("2019-10-10", "2018-10-10"),
        ("2020-02-29", "2019-02-28"),
        ("2021-02-28", "2020-02-28"),
    ],
)
def test_years_before_subtracts_calendar_year(spark, day, expected):
    assert str(spark.range(1).select(years_before(day, 1)).first()[0]) == expected


def test_decimal_number_parses_only_valid_decimal_literals(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    candidates = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e-+ d", repeat=length)
    ]
    lines = make_dataframe(
        spark, "stored_lines", [dict(line=text) for text in candidates]
    )
    actual = dict(lines.select("line", decimal_number(F.col("line"))).collect())
    assert actual == {
        text: float(text) if decimal_pattern.fullmatch(text) else None
        for text in candidates
    }


def test_field_count_ignores_trailing_commas_and_csv_quoting(spark):
    lines = parse_quote_lines(spark, None, "", ",,", "a,,", ",a", '"a,b"')
    assert [row.field_count for row in lines.collect()] == [0, 0, 0, 1, 2, 2]


@pytest.mark.parametrize(
    ("day", "opening"), [("2019-02-30", 1), ("2019-02-03", 0), ("2019-02-03", "NaN")]
)
def test_invalid_line_is_dropped_or_raises_in_fail_mode(spark, day, opening):
    lines = parse_quote_lines(spark, make_vendor_line(day, opening, 2) + ",AAA,1")
    assert quotes.to_bars(lines).count() == 0
    with pytest.raises(PySparkException, match="invalid quote line"):
        quotes.to_bars(lines, on_invalid="fail").collect()


def test_mid_file_header_is_skipped_without_error(spark):
    quote_line = make_vendor_line("2020-01-02", 1, 2) + ",AAA,1"
    assert (
        quotes.to_bars(
            parse_quote_lines(spark, quote_line, "timestamp,open", quote_line),
            on_invalid="fail",
        ).count()
        == 2
    )


def test_close_field_can_select_unadjusted_close(spark):
    lines = parse_quote_lines(
        spark, "2020-01-02,1,2,3,4,5,6,7,8,AAA,4", close_field="close"
    )
    assert quotes.to_bars(lines).first().adj_close == 4


def test_date_range_bounds_are_exclusive(spark):
    filtered_bars = quotes.filter_date_range(
        make_dataframe(spark, "daily_bars", make_panel_rows()),
        "2020-01-03",
        "2020-01-07",
    )
    assert {row.trade_date for row in filtered_bars.collect()} == {january(6)}


def test_select_symbols_requires_exact_match(spark):
    filtered_bars = quotes.select_symbols(
        make_dataframe(spark, "daily_bars", make_panel_rows()), ["AAA", "bbb", "CCC "]
    )
    assert {row.symbol for row in filtered_bars.collect()} == {"AAA"}


def test_get_quotes_as_of_returns_point_in_time_prices(spark):
    rows = [
        dict(
            fetch_id=fetch_id,
            line_no=0,
            symbol="AAA",
            line=make_vendor_line("2020-01-02", 1, close),
        )
        for fetch_id, close in {1: "2", 2: "2.0", 4: "3", 6: "2"}.items()
    ]
    revisions = quote_revisions(make_dataframe(spark, "feed_lines", rows))
    assert sorted((row.version_no, row.sightings) for row in revisions.collect()) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    closes_by_fetch_id = {
        fetch_id: [
            row.adj_close for row in get_quotes_as_of(revisions, fetch_id).collect()
        ]
        for fetch_id in (0, 3, 4, 9)
    }
    assert closes_by_fetch_id == {0: [], 3: [2], 4: [3], 9: [2]}
