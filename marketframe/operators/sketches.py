"""Approximate aggregations that scan the largest tables once and shuffle only fixed-size sketches.

Each partition produces one sketch per group. Sketches are merged in two stages, so the scan keeps its
full parallelism and no single task receives a sketch from every partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import FACTOR
from marketframe.operators.bars import filter_gainers

# Theta sketches with 2^14 entries are exact up to that cardinality and have a standard error of 0.8% above it.
SKETCH_SIZE_BITS = 14

# Number of intermediate groups that partition sketches are merged into before the final single-task merge.
MERGE_GROUPS = 256
MERGE_GROUP_EXPR = f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"


def approx_factor_percentiles(
    bars: DataFrame, levels: Sequence[int], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate factor percentiles per year and overall (null year), with a rank error of at most ``rank_error``."""
    # Half of the error budget goes to the group sketches, and half to approximating each with evenly spaced quantiles.
    quantile_count = math.ceil(1 / rank_error)
    probabilities = F.split(
        F.lit(",".join(str((i + 0.5) / quantile_count) for i in range(quantile_count))),
        ",",
    ).cast("array<double>")
    summaries = (
        bars.selectExpr(
            "year(trade_date) AS trade_year", f"{FACTOR} AS factor", MERGE_GROUP_EXPR
        )
        .groupBy("trade_year", "merge_group")
        .agg(
            F.count("*").alias("bars"),
            F.percentile_approx("factor", probabilities, 2 * quantile_count).alias(
                "quantiles"
            ),
        )
        .selectExpr("trade_year", "bars", "explode(quantiles) AS factor")
        .selectExpr("explode(array(trade_year, NULL)) AS trade_year", "bars", "factor")
    )
    ranked = summaries.selectExpr(
        "*",
        "sum(bars) OVER (PARTITION BY trade_year ORDER BY factor) / sum(bars) OVER (PARTITION BY trade_year) AS share",
    )
    percentile_exprs = ", ".join(
        f"min(if(share >= {level / 100}, factor, NULL))" for level in levels
    )
    return (
        ranked.groupBy("trade_year")
        .agg(
            F.expr(f"sum(bars) div {quantile_count} AS bar_count"),
            F.expr(f"array({percentile_exprs}) AS factor"),
        )
        .withColumn("percent_level", F.lit(list(levels)))
        .selectExpr(
            "trade_year", "bar_count", "inline(arrays_zip(percent_level, factor))"
        )
        .select("trade_year", "percent_level", "bar_count", "factor")
    )


def approx_distinct_gainers(bars: DataFrame) -> DataFrame:
    """Count gaining bars and estimate their distinct symbol count per month, per year and overall.

    Yearly and overall estimates are unions of the monthly sketches. A sketch keeps the smallest hashes, so
    its estimate depends only on the set of symbols, not on row order or duplicates.
    """
    monthly_sketches = (
        filter_gainers(bars)
        .selectExpr(
            "symbol", "trunc(trade_date, 'month') AS month_start", MERGE_GROUP_EXPR
        )
        .groupBy("month_start", "merge_group")
        .agg(
            F.expr("count(*) AS gainer_bars"),
            F.expr(f"theta_sketch_agg(xxhash64(symbol), {SKETCH_SIZE_BITS}) AS sketch"),
        )
    )
    periods_expr = "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'total', NULL) AS (grain, period_start)"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(gainer_bars) AS gainer_bars"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_SIZE_BITS})) AS gainer_symbols"
            ),
        )
    )


def approx_heavy_symbols(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all symbols with at least ``min_share`` of the rows, and none below half that share.

    The frequent-items sketch is sized to keep its count error below a quarter of that share.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        feed.selectExpr("symbol", MERGE_GROUP_EXPR)
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS group_rows"),
            F.expr(f"approx_top_k_accumulate(symbol, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so an empty feed yields no rows; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(group_rows) AS total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (symbol, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
    )
