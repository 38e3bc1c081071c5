"""Jobs that each export one derived table for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.bars import filter_valid_bars
from marketframe.operators.calendar import join_calendar, build_trading_calendar
from marketframe.operators.feed import quote_revisions, get_rejected_lines
from marketframe.operators.partitioning import get_partition_count
from marketframe.operators.quality import validate_bars
from marketframe.sources.filesystem import require_paths
from marketframe.sources.versioned_table import VersionedTable

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000


def write_quarantine(feed: DataFrame, output_path: str) -> DataFrame:
    """Write rejected vendor lines and their rejection reasons to the ``quarantine`` table."""
    return _overwrite_table(get_rejected_lines(feed), output_path, "quarantine")


def write_quote_revisions(feed: DataFrame, output_path: str) -> DataFrame:
    """Write each quote's full revision history to the ``quote_revisions`` table."""
    return _overwrite_table(quote_revisions(feed), output_path, "quote_revisions")


def write_breaches(bars: DataFrame, output_path: str) -> DataFrame:
    """Write each bar's data quality violations to the ``breaches`` table."""
    return _overwrite_table(validate_bars(bars), output_path, "breaches")


def export_newest_first(bars: DataFrame, output_path: str) -> DataFrame:
    """Write valid bars to the ``newest_first`` table, globally sorted by descending date in file name order.

    Range partitioning by date and ``bar_id`` spreads a skewed date across multiple files. Returns
    the exported bars, read back with each date's ``recency`` and each bar's global ``sort_position``.
    """
    valid_bars = filter_valid_bars(bars)
    sort_keys = [F.desc("trade_date"), "bar_id"]
    partitioned = valid_bars.repartitionByRange(
        min(get_partition_count(bars), MAX_ORDERED_FILES), *sort_keys
    )
    ranked = join_calendar(
        partitioned, build_trading_calendar(valid_bars), "recency"
    ).sortWithinPartitions(*sort_keys)
    exported = _overwrite_table(ranked, output_path, "newest_first").selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    file_offsets = (
        exported.groupBy("file_name")
        .count()
        .selectExpr(
            "file_name", "sum(count) OVER (ORDER BY file_name) - count AS offset"
        )
    )
    return exported.join(F.broadcast(file_offsets), "file_name").selectExpr(
        *bars.columns, "recency", "offset + row_index AS sort_position"
    )


def _overwrite_table(df: DataFrame, output_path: str, table_name: str) -> DataFrame:
    require_paths(output_path=output_path)
    return (
        VersionedTable(df.sparkSession, f"{output_path}/{table_name}")
        .replace(df)
        .read()
    )
