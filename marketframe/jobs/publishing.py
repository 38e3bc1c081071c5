"""Publish the bar table for downstream consumers that do not use this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.sources.filesystem import require_paths
from marketframe.sources.monthly_table import format_month
from marketframe.sources.published_months import publish_months, read_published
from marketframe.sources.scratch import checkpoint


def publish_bars(bars: DataFrame, folder: str, edition: int) -> DataFrame:
    """Publish ``bars`` as plain monthly files, then read the folder back and return per-month totals."""
    require_paths(folder=folder)
    changed_months = publish_months(bars, folder, edition)
    by_month = read_published(bars.sparkSession, folder).groupBy(
        F.expr("trunc(trade_date, 'month') AS month_start")
    )
    totals = by_month.agg(
        F.expr("count(*) AS bar_count"),
        F.expr("count(DISTINCT symbol) AS symbol_count"),
        F.expr("sum(open_price) AS open_total"),
        F.expr("sum(adj_close) AS adj_close_total"),
        F.expr("sum(coalesce(double(volume), 0)) AS volume_total"),
    )
    is_changed = (
        format_month("month_start").isin(sorted(changed_months)).alias("changed")
    )
    return checkpoint(totals.select(F.lit(edition).alias("edition"), "*", is_changed))
