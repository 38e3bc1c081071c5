"""Strict date parsing and date helpers for arguments and columns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd format with ASCII digits only. Year 0000 is invalid.
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: date | str | None) -> date:
    """Parse a date argument, raising ``ValueError`` unless it is a valid date in yyyy-MM-dd format."""
    text = str(value)
    if not re.fullmatch(ISO_DATE, text):
        raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"{text} is not an existing day") from None


def parse_period(start: date | str | None, end: date | str | None) -> tuple[date, date]:
    """Parse and validate a date range, so that a job can fail before writing any output."""
    start_date = parse_date(start)
    end_date = parse_date(end)
    if start_date >= end_date:
        raise ValueError(
            f"the start date {start_date} must lie before the end date {end_date}"
        )
    return start_date, end_date


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd, returning null for other formats and invalid dates such as February 30."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def years_before(reference_date: date | str, years: int) -> Column:
    """Subtract ``years`` from a date. February 29 becomes February 28 in non-leap years."""
    return F.add_months(F.lit(parse_date(reference_date)), -12 * years)


def month_index_sql(col_name: str) -> str:
    """Return a SQL expression that maps a date column to a sequential calendar month index."""
    return f"(12 * year({col_name}) + month({col_name}))"


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """True if the column's value is in ``dates``. Uses literals to allow predicate pushdown and file skipping."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{col_name} IN ({date_literals})" if date_literals else "false")
