"""Exact percentiles, linearly interpolated at position ``p * (n - 1)``.

An exact percentile buffers the whole group in memory, so these are only applied to groups with at most
one value per calendar day or per trial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Benchmark percentile levels, in report order.
REPORT_LEVELS = (99, 75, 50, 25)


def percentile_column_name(level: int) -> str:
    """Return the column name for a percentile level, such as ``p99`` or ``p01``."""
    return f"p{level:02d}"


def percentile_columns(
    value_expr: str, levels: Sequence[int] = REPORT_LEVELS, weight: str = "1"
) -> list[Column]:
    """Return one percentile aggregate per level, using ``weight`` as each row's frequency.

    The result is null if no values contribute. All columns share one aggregation buffer.
    """
    fractions = ", ".join(str(level / 100) for level in levels)
    agg_sql = f"percentile({value_expr}, array({fractions}), {weight})"
    return [
        F.expr(f"{agg_sql}[{index}] AS {percentile_column_name(level)}")
        for index, level in enumerate(levels)
    ]


def sorted_percentile(array_col: str, level: float) -> Column:
    """Return the percentile of an array column already sorted in ascending order, or null for an empty array."""
    position = f"({level / 100}D * (size({array_col}) - 1))"
    lower = f"get({array_col}, int(floor({position})))"
    upper = f"get({array_col}, int(ceil({position})))"
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")
