"""Exact ranks and running sums within groups that may be too large for one task.

A window shuffles an entire group, such as all bars for a date, to one task, so group sizes are checked
first. Oversized groups are range-partitioned, each partition is processed independently, and the totals
of preceding partitions are added from an offset table. That table has fewer rows than groups and partitions
combined, so it is broadcast. The group key must have low cardinality, like dates, but groups can be any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketframe.operators.partitioning import (
    is_hot,
    partition_by_range,
    get_partition_count,
)


def with_running_totals(
    df: DataFrame, group_key: str, order: Sequence[Column | str], value: str = "1"
) -> DataFrame:
    """Add ``running_count`` and the ``running_sum`` of ``value``, both including the current row, and ``group_size``.

    ``order`` must be a total ordering within each group. ``df`` is read more than once, so it should be cheap to read.
    """
    size_stats = (
        df.groupBy(group_key)
        .count()
        .selectExpr("coalesce(max(count), 0)", "coalesce(sum(count), 0)")
    )
    if not is_hot(df, *size_stats.first()):
        window = Window.partitionBy(group_key).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            _running_total_columns(window, value)
            | {"group_size": F.count("*").over(unbounded_window)}
        )

    partitioned = partition_by_range(df, group_key, *order)
    preceding_window = f"(PARTITION BY {group_key} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = (
        partitioned.groupBy(group_key, "_slice")
        .agg(F.expr("count(*) AS size"), F.expr(f"sum({value}) AS total"))
        .selectExpr(
            group_key,
            "_slice",
            f"coalesce(sum(size) OVER {preceding_window}, 0) AS _count_before",
            f"coalesce(sum(total) OVER {preceding_window}, 0) AS _sum_before",
            f"sum(size) OVER (PARTITION BY {group_key}) AS group_size",
        )
    )
    return (
        partitioned.repartitionById(get_partition_count(df), "_slice")
        .withColumns(
            _running_total_columns(
                Window.partitionBy(group_key, "_slice").orderBy(*order), value
            )
        )
        .join(F.broadcast(offsets), [group_key, "_slice"])
        .selectExpr(
            *df.columns,
            "_count_before + running_count AS running_count",
            "_sum_before + running_sum AS running_sum",
            "group_size",
        )
    )


def _running_total_columns(window: WindowSpec, value: str) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "running_count": F.count("*").over(running_window),
        "running_sum": F.sum(F.expr(value)).over(running_window),
    }
