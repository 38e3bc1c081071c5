"""Join user portfolios to the histories of their symbols.

The join is skewed: a popular symbol appears in a large share of portfolios, and each needs its full
history. Histories are therefore collected into arrays per symbol, attached with a salted join, and
only exploded into rows after repartitioning by portfolio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import all_positive
from marketframe.operators.partitioning import (
    lookup_join,
    salted_join,
    get_partition_count,
)

# Window specification for a portfolio's history in date order.
PORTFOLIO_WINDOW_SPEC = "PARTITION BY portfolio_id ORDER BY trade_date"

# Portfolios with more members than this are aggregated across multiple tasks.
MEMBERS_PER_TASK = 1000


def filter_funded_portfolios(portfolios: DataFrame) -> DataFrame:
    """Keep portfolios with a finite, positive ``fund``."""
    return portfolios.filter(all_positive("fund"))


def get_max_portfolio_size(portfolios: DataFrame) -> int:
    """Return the length of the longest ``symbols`` array."""
    return portfolios.agg(F.expr("coalesce(max(size(symbols)), 0)")).first()[0]


def explode_portfolio_members(portfolios: DataFrame) -> DataFrame:
    """Return one row per portfolio and distinct non-null ``symbol``, with ``member_no`` and ``member_count``."""
    deduplicated = portfolios.withColumn(
        "symbols", F.expr("array_except(symbols, array(string(NULL)))")
    )
    with_member_count = deduplicated.selectExpr("*", "size(symbols) AS member_count")
    return with_member_count.selectExpr(
        "*", "posexplode(symbols) AS (member_no, symbol)"
    ).drop("symbols")


def filter_portfolios_by_symbols(portfolios: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep portfolios that hold at least one ``symbol`` in ``rows``."""
    holdings = portfolios.selectExpr("portfolio_id", "explode(symbols) AS symbol")
    matched_holdings = lookup_join(
        holdings, rows.select("symbol").distinct(), ["symbol"], "left_semi"
    )
    return portfolios.join(
        matched_holdings.select("portfolio_id").distinct(), "portfolio_id", "left_semi"
    )


def get_member_histories(portfolios: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Return portfolio members with their date-sorted ``history`` strictly between ``start_date`` and ``end_date``.

    ``daily_values`` must have one row per ``symbol`` and ``trade_date``. Each history is a struct of
    parallel arrays, one per column, of length ``day_count`` (possibly 0).
    """
    history_cols = [
        "trade_date",
        *(
            name
            for name in daily_values.columns
            if name not in ("symbol", "trade_date")
        ),
    ]
    symbol_histories = (
        daily_values.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct(*history_cols))).alias("rows"))
        .select(
            "symbol",
            F.struct(*(F.col("rows")[name].alias(name) for name in history_cols)).alias(
                "whole"
            ),
        )
    )
    members = explode_portfolio_members(portfolios)
    slice_exprs = (
        f"slice(whole.{name}, skipped + 1, day_count) AS {name}"
        for name in history_cols
    )
    with_bounds = with_period_bounds(
        salted_join(members, symbol_histories, "symbol", "portfolio_id")
    )
    return with_bounds.selectExpr(
        *members.columns, "day_count", f"struct({', '.join(slice_exprs)}) AS history"
    )


def with_period_bounds(rows: DataFrame) -> DataFrame:
    """Add the slice bounds of the dates strictly between ``start_date`` and ``end_date``.

    ``skipped`` is the offset into the sorted ``whole.trade_date`` array and ``day_count`` is the slice length.
    """
    bounds_expr = f"struct({_count_dates_before('start_date + 1')} AS skipped, {_count_dates_before('end_date')} AS reached)"
    # The generator prevents a downstream filter on day_count from re-evaluating the binary search.
    with_bounds = rows.selectExpr("*", f"inline(array({bounds_expr}))")
    return with_bounds.selectExpr("*", "greatest(reached - skipped, 0) AS day_count")


def explode_member_histories(
    portfolios: DataFrame, daily_values: DataFrame
) -> DataFrame:
    """Explode each member's history for the period into rows, replacing ``symbol`` with ``portfolio_id`` and ``fund``.

    The result is partitioned by portfolio, so its daily aggregations and date windows need no further
    shuffle. Members are split across partitions only if a portfolio exceeds ``MEMBERS_PER_TASK``.
    """
    history_cols = [name for name in daily_values.columns if name != "symbol"]
    partition_cols = (
        ["portfolio_id", "share"]
        if get_max_portfolio_size(portfolios) > MEMBERS_PER_TASK
        else ["portfolio_id"]
    )
    member_histories = get_member_histories(portfolios, daily_values).selectExpr(
        "portfolio_id",
        "fund",
        f"member_no div {MEMBERS_PER_TASK} AS share",
        *(f"history.{name} AS {name}" for name in history_cols),
    )
    return member_histories.repartition(
        get_partition_count(daily_values), *partition_cols
    ).select("portfolio_id", "fund", F.inline(F.arrays_zip(*history_cols)))


def compute_portfolio_means(
    portfolios: DataFrame, daily_values: DataFrame, value: str
) -> DataFrame:
    """Average ``value`` across members per portfolio and date, ignoring missing values and retaining ``fund``."""
    return (
        explode_member_histories(
            portfolios, daily_values.select("symbol", "trade_date", value)
        )
        .groupBy("portfolio_id", "trade_date")
        .agg(F.avg(value).alias(value), F.max("fund").alias("fund"))
    )


def _count_dates_before(day: str) -> str:
    """Build a SQL expression that counts the sorted history dates before ``day`` using a bitwise binary search."""
    bit_positions = "sequence(int(log2(size(whole.trade_date))) + 1, 0, -1)"
    candidate_count = "found + shiftleft(1, bit)"
    return f"aggregate({bit_positions}, 0, (found, bit) -> if(get(whole.trade_date, {candidate_count} - 1) < {day}, {candidate_count}, found))"
