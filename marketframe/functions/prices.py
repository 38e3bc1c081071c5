"""Predicates and metrics for bar prices.

Spark orders NaN above infinity, so two simple comparisons exclude NaN and both infinities
and can be pushed down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar's weight in the daily allocation, and its gross return at the adjusted and unadjusted close.
GAIN = "greatest(adj_close - open_price, 0)"
FACTOR = "(adj_close / open_price)"
TRADED_FACTOR = "(close_price / open_price)"


def all_finite(*cols: str) -> Column:
    """True if none of the named columns is null, NaN or infinite. Never null."""
    return _all_finite_above("double('-inf')", cols)


def all_positive(*cols: str) -> Column:
    """True if all the named columns are finite and greater than zero. Never null."""
    return _all_finite_above("0", cols)


def is_valid_bar() -> Column:
    """True if a bar has a finite, positive open price (a safe divisor) and a finite adjusted close."""
    return all_positive("open_price") & all_finite("adj_close")


def is_tombstone() -> Column:
    """True if an update deletes a bar, indicated by a null open price and a null adjusted close."""
    return F.expr("open_price IS NULL AND adj_close IS NULL")


def _all_finite_above(lower_bound: str, cols: tuple[str, ...]) -> Column:
    return F.expr(
        " AND ".join(
            f"{c} IS NOT NULL AND {c} > {lower_bound} AND {c} < double('inf')"
            for c in cols
        )
    )
