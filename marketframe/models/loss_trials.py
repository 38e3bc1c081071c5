"""Monte Carlo simulation of portfolio losses over a holding period.

Member log returns are modelled as jointly normal, with their historical means and covariances. Each trial
weights every historical date by a standard normal draw, which reproduces these covariances exactly without
building the covariance matrix. Draws depend only on seed and date, so member blocks can run independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.draws import DEFAULT_SEED
from marketframe.functions.matrices import centre_rows, build_return_matrix
from marketframe.operators.bars import MIN_RETURN_OBSERVATIONS, compute_intraday_returns
from marketframe.operators.holdings import (
    filter_funded_portfolios,
    get_member_histories,
)
from marketframe.operators.partitioning import get_partition_count
from marketframe.sources.scratch import materialize

MEMBERS_PER_BLOCK = 500

RESULT_SCHEMA = "portfolio_id BIGINT, member_count INT, mean_loss DOUBLE, var_95 DOUBLE, var_99 DOUBLE"


def monte_carlo_portfolio_loss(
    portfolios: DataFrame,
    bars: DataFrame,
    hold_days: int = 20,
    trials: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each portfolio's ``mean_loss``, ``var_95`` and ``var_99``, equally weighting members with enough history."""
    members = get_member_histories(
        filter_funded_portfolios(portfolios),
        compute_intraday_returns(bars).selectExpr("*", "unix_date(trade_date) AS day"),
    )
    blocks = materialize(
        members.filter(f"day_count >= {MIN_RETURN_OBSERVATIONS}")
        .groupBy(
            "portfolio_id",
            "fund",
            F.expr(f"member_no div {MEMBERS_PER_BLOCK} AS block"),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(symbol, history.day AS days, history.move AS moves))) AS members"
            )
        )
    )
    calendars = (
        blocks.selectExpr(
            "portfolio_id", "block", "array_distinct(flatten(members.days)) AS days"
        )
        .groupBy("portfolio_id")
        .agg(
            F.expr("array_distinct(flatten(collect_set(days))) AS days"),
            F.expr("collect_list(block) AS blocks"),
        )
        .selectExpr(
            "portfolio_id", "explode(blocks) AS block", "sort_array(days) AS calendar"
        )
    )
    all_days = np.sort(
        bars.selectExpr("unix_date(trade_date)").distinct().toArrow()[0].to_numpy()
    )

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.empty((len(all_days), trials), np.float32)
        for row, day in zip(draws, all_days.tolist()):
            np.random.default_rng([seed, day % 2**32]).standard_normal(
                dtype=np.float32, out=row
            )
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            calendar, histories = (
                block[name][0].values for name in ("calendar", "members")
            )
            log_returns = np.log1p(
                build_return_matrix(
                    pa.RecordBatch.from_struct_array(histories), calendar.to_numpy()
                )
            )
            day_indices = np.searchsorted(all_days, calendar)
            loadings = np.zeros((len(log_returns), day_indices[-1] + 1), np.float32)
            loadings[:, day_indices] = centre_rows(log_returns) * np.sqrt(
                hold_days / len(day_indices)
            )
            shocks = (
                loadings[:, day_indices[0] :]
                @ draws[day_indices[0] : day_indices[-1] + 1]
            )
            growth_sums = np.exp(
                hold_days * log_returns.mean(axis=1, keepdims=True) + shocks
            ).sum(axis=0)
            columns = {
                "members": [len(log_returns)],
                "growths": [growth_sums.tobytes()],
            }
            yield pa.record_batch(
                {name: block[name] for name in ("portfolio_id", "fund")} | columns
            )

    def summarise_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member_count, growth_sums = 0, np.zeros(trials)
        for block in (row for batch in batches for row in batch.to_pylist()):
            member_count = member_count + block["members"]
            growth_sums = growth_sums + np.frombuffer(block["growths"])
        losses = block["fund"] * (1 - growth_sums / member_count)
        values = (
            block["portfolio_id"],
            np.int32(member_count),
            losses.mean(),
            *np.percentile(losses, [95, 99]),
        )
        names = ["portfolio_id", "member_count", "mean_loss", "var_95", "var_99"]
        yield pa.record_batch([[value] for value in values], names)

    return (
        blocks.repartition(get_partition_count(bars), "portfolio_id", "block")
        .join(calendars.hint("merge"), ["portfolio_id", "block"])
        .mapInArrow(
            run_trials,
            "portfolio_id BIGINT, fund DOUBLE, members BIGINT, growths BINARY",
        )
        .groupBy("portfolio_id")
        .applyInArrow(summarise_losses, RESULT_SCHEMA)
    )
