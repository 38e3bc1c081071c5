"""Long-only minimum-variance portfolio optimisation.

Risk is ``sqrt(variance of the weighted returns + RIDGE * sum of squared weights)``. Portfolios are
solved exactly and in parallel, each within a single task. Portfolios too large for one task are split
into blocks of members and solved iteratively, with each pass over the blocks updating all of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.matrices import centre_rows, build_return_matrix
from marketframe.operators.bars import MIN_RETURN_OBSERVATIONS, compute_intraday_returns
from marketframe.operators.holdings import get_member_histories, get_max_portfolio_size
from marketframe.operators.partitioning import (
    broadcast_if_small,
    lookup_join,
    get_partition_count,
)
from marketframe.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

RIDGE = 1e-6

# The covariance matrix of this many members takes 50 MB and about a second to solve.
MEMBERS_PER_SOLVE = 2500

# A large portfolio has converged when its risk is provably within this relative tolerance of the minimum.
OPTIMALITY_GAP = 1e-9
MAX_NEWTON_STEPS = 200
STEP_LENGTHS = 0.7 ** np.arange(64)
BLOCKS_PER_SUM = 64

RESULT_SCHEMA = "portfolio_id BIGINT, symbol STRING, weight DOUBLE, least_risk DOUBLE, equal_risk DOUBLE"
RESULT_COLUMNS = ["portfolio_id", "symbol", "weight", "least_risk", "equal_risk"]
_SERIES_SCHEMA = "series ARRAY<DOUBLE>"
_SOLVER_STATE_SCHEMA = f"{_SERIES_SCHEMA}, direction ARRAY<DOUBLE>, stakes DOUBLE, least_risk DOUBLE, equal_risk DOUBLE, settled BOOLEAN"


def minimum_variance_weights(
    portfolios: DataFrame, bars: DataFrame, members_per_task: int = MEMBERS_PER_SOLVE
) -> DataFrame:
    """Return the optimal ``weight`` of each member with enough history, and its portfolio's ``least_risk`` and ``equal_risk``."""
    members = (
        get_member_histories(
            portfolios,
            compute_intraday_returns(bars).selectExpr(
                "*", "unix_date(trade_date) AS day"
            ),
        )
        .filter(f"day_count >= {MIN_RETURN_OBSERVATIONS}")
        .selectExpr(
            "portfolio_id", "symbol", "history.day AS days", "history.move AS moves"
        )
    )
    if get_max_portfolio_size(portfolios) <= members_per_task:
        return _solve_per_portfolio(members)

    members = materialize(members)
    block_counts = members.groupBy("portfolio_id").agg(
        F.expr(f"ceil(count(*) / {members_per_task}) AS blocks")
    )
    members = lookup_join(
        members, block_counts.filter("blocks > 1"), ["portfolio_id"], "left"
    )
    single_task_weights = _solve_per_portfolio(members.filter("blocks IS NULL"))
    return single_task_weights.unionByName(
        _solve_in_blocks(members.filter("blocks IS NOT NULL"))
    )


def _solve_per_portfolio(members: DataFrame) -> DataFrame:
    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by("symbol")
        covariance = _regularised_covariance(centre_rows(build_return_matrix(table)))
        unscaled_weights = _solve_unscaled_weights(covariance)
        weights = unscaled_weights / unscaled_weights.sum()
        min_risk, equal_weight_risk = (
            np.full(len(table), variance**0.5)
            for variance in (weights @ covariance @ weights, covariance.mean())
        )
        columns = [
            table["portfolio_id"],
            table["symbol"],
            weights,
            min_risk,
            equal_weight_risk,
        ]
        return pa.table(columns, RESULT_COLUMNS)

    repartitioned = members.repartition(get_partition_count(members), "portfolio_id")
    return repartitioned.groupBy("portfolio_id").applyInArrow(solve, RESULT_SCHEMA)


def _regularised_covariance(rows: np.ndarray) -> np.ndarray:
    return rows @ rows.T / rows.shape[1] + RIDGE * np.eye(len(rows))


def _solve_unscaled_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for the optimal weights, up to a scale factor, using the active-set method.

    The solution is non-negative, with ``covariance @ weights`` equal to 1 for every held member
    and at least 1 for all others. Each improving iteration increases the sum of the weights.
    """
    weights = np.zeros(len(covariance))
    best_sum = -1.0
    while (
        weights.sum() > best_sum
        and (entering := (weights == 0) & (covariance @ weights < 1 - 1e-8)).any()
    ):
        best_sum = weights.sum()
        support = np.flatnonzero(entering | (weights > 0))
        while (
            target := np.linalg.solve(
                covariance[np.ix_(support, support)], np.ones(len(support))
            )
        ).min() < 0:
            # Step towards the target until the first weights reach zero, then drop those members from the support.
            current = weights[support]
            step_limits = np.divide(
                current,
                current - target,
                out=np.full(len(support), np.inf),
                where=target < 0,
            )
            leaving = step_limits == step_limits.min()
            weights[support] = np.where(
                leaving, 0, current + step_limits.min() * (target - current)
            ).clip(min=0)
            support = support[~leaving]
        weights[support] = target
    return weights


class _PortfolioTotals(NamedTuple):
    """Sums over a portfolio's members, evaluated at a given ``series``."""

    members: float
    stakes: float
    squared_stakes: float
    moves: np.ndarray
    staked_moves: np.ndarray
    held_gram: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, series: np.ndarray) -> np.ndarray:
        weights = _unscaled_weights(rows, series)
        held_rows = rows[weights > 0]
        totals = cls(
            len(rows),
            weights.sum(),
            weights @ weights,
            rows.sum(axis=0),
            weights @ rows,
            held_rows.T @ held_rows,
        )
        return np.concatenate(totals, axis=None)

    @classmethod
    def unpack(cls, values: np.ndarray, num_dates: int) -> _PortfolioTotals:
        rows = values[3:].reshape(-1, num_dates)
        return cls(*values[:3], rows[0], rows[1], rows[2:])


def _solve_in_blocks(members: DataFrame) -> DataFrame:
    """Solve large portfolios for their daily return series, then derive the member weights from it.

    The ``series`` minimises ``ridge * |series|^2 + |max(0, 1 - moves @ series)|^2``, a problem with one
    unknown per date. Newton's method solves it in finitely many steps (Keerthi and DeCoste, 2005),
    starting from the mean of the per-block optima. Only convergence counts are collected to the driver.
    """
    days = (
        members.selectExpr("portfolio_id", "explode(days) AS day")
        .distinct()
        .groupBy("portfolio_id")
    )
    calendars = days.agg(F.expr("sort_array(collect_list(day)) AS calendar"))
    members_by_block = members.groupBy(
        "portfolio_id", "blocks", F.expr("pmod(xxhash64(symbol), blocks) AS block")
    )
    blocks = members_by_block.agg(
        F.expr("collect_list(struct(symbol, days, moves)) AS members")
    )
    blocks = lookup_join(blocks, calendars, ["portfolio_id"])
    blocks = checkpoint(
        blocks.repartition(get_partition_count(members), "portfolio_id", "block")
    )

    def join_to_blocks(state: DataFrame) -> DataFrame:
        replicated_state = state.selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        return blocks.join(
            broadcast_if_small(replicated_state), ["portfolio_id", "blocks", "block"]
        )

    state = _run_solver_pass(
        blocks,
        _block_optimal_series,
        lambda total, state: {"series": total / state["blocks"]},
        _SERIES_SCHEMA,
    )
    converged_states = []
    for step in range(1, MAX_NEWTON_STEPS + 1):
        state = checkpoint(
            _run_solver_pass(
                join_to_blocks(state),
                lambda rows, state: _PortfolioTotals.of(rows, state["series"]),
                _evaluate_solver_state,
                _SOLVER_STATE_SCHEMA,
            )
        )
        num_converged, num_unconverged = state.selectExpr(
            "count_if(settled)", "count_if(NOT settled)"
        ).first()
        if not num_unconverged or step == MAX_NEWTON_STEPS:
            break
        converged_states += [state.filter("settled")] * bool(num_converged)
        state = _run_solver_pass(
            join_to_blocks(state.filter("NOT settled")),
            _line_search_costs,
            _select_best_step,
            _SERIES_SCHEMA,
        )
    if num_unconverged:
        log.warning(
            "the weights of %d portfolios have not settled after %d steps",
            num_unconverged,
            MAX_NEWTON_STEPS,
        )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, rows, state in _unpack_blocks(batches):
            member_columns = {
                "symbol": symbols,
                "weight": _unscaled_weights(rows, state["series"]) / state["stakes"],
            }
            portfolio_columns = {
                name: np.full(len(rows), state[name])
                for name in RESULT_COLUMNS
                if name not in member_columns
            }
            yield pa.record_batch(member_columns | portfolio_columns).select(
                RESULT_COLUMNS
            )

    return join_to_blocks(reduce(DataFrame.union, converged_states, state)).mapInArrow(
        compute_weights, RESULT_SCHEMA
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, dict]]:
    """Yield each block's symbols, centred return matrix and remaining columns."""
    for batch in batches:
        for members, state in zip(
            batch["members"], batch.drop_columns("members").to_pylist()
        ):
            histories = pa.RecordBatch.from_struct_array(members.values)
            yield histories["symbol"], centre_rows(
                build_return_matrix(histories, np.array(state.pop("calendar")))
            ), state


def _run_solver_pass(
    blocks: DataFrame,
    block_fn: Callable[[np.ndarray, dict], np.ndarray],
    update_fn: Callable[[np.ndarray, dict], dict],
    state_schema: str,
) -> DataFrame:
    """Sum ``block_fn`` over each portfolio's blocks in two stages, then compute its next state with ``update_fn``."""

    def evaluate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (_, rows, state) in enumerate(_unpack_blocks([batch])):
                state_row = batch.drop_columns(["members", "calendar"]).slice(index, 1)
                yield state_row.append_column(
                    "total", pa.array([block_fn(rows, state).tobytes()])
                )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = sum(
                (np.frombuffer(partial.as_buffer()) for partial in batch["total"]),
                total,
            )
        yield batch.slice(0, 1).drop_columns("total").append_column(
            "total", pa.array([total.tobytes()])
        )

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        [state] = next(sum_partials(batches)).to_pylist()
        next_state = update_fn(np.frombuffer(state["total"]), state)
        yield pa.RecordBatch.from_pylist(
            [{name: state[name] for name in ("portfolio_id", "blocks")} | next_state]
        )

    schema = blocks.drop("members", "calendar").withColumn("total", F.lit(b"")).schema
    groups = blocks.mapInArrow(evaluate_blocks, schema).groupBy(
        "portfolio_id", F.expr(f"block div {BLOCKS_PER_SUM}")
    )
    portfolios = groups.applyInArrow(sum_partials, schema).groupBy("portfolio_id")
    return portfolios.applyInArrow(
        update_state, f"portfolio_id BIGINT, blocks BIGINT, {state_schema}"
    )


def _unscaled_weights(rows: np.ndarray, series: np.ndarray) -> np.ndarray:
    return (1 - rows @ series).clip(min=0)


def _block_optimal_series(rows: np.ndarray, _: dict) -> np.ndarray:
    return _solve_unscaled_weights(_regularised_covariance(rows)) @ rows / rows.shape[1]


def _evaluate_solver_state(total: np.ndarray, state: dict) -> dict:
    """Compute the risks, convergence flag and Newton direction at the current series."""
    series = np.array(state["series"])
    num_dates = len(series)
    ridge = RIDGE * len(series)
    totals = _PortfolioTotals.unpack(total, len(series))
    variance = (
        totals.staked_moves @ totals.staked_moves + ridge * totals.squared_stakes
    ) / num_dates
    variance = variance / totals.stakes**2 if totals.stakes else np.inf
    equal_weight_returns = totals.moves / totals.members
    return {
        "series": series,
        "direction": np.linalg.solve(
            totals.held_gram + ridge * np.eye(num_dates),
            totals.staked_moves - ridge * series,
        ),
        "stakes": totals.stakes,
        "least_risk": variance**0.5,
        "equal_risk": (
            equal_weight_returns @ equal_weight_returns / num_dates
            + RIDGE / totals.members
        )
        ** 0.5,
        "settled": bool(
            (1 - OPTIMALITY_GAP) * variance
            <= RIDGE / (ridge * series @ series + totals.squared_stakes)
        ),
    }


def _line_search_candidates(state: dict) -> np.ndarray:
    return np.array(state["series"])[:, None] + np.outer(
        state["direction"], STEP_LENGTHS
    )


def _line_search_costs(rows: np.ndarray, state: dict) -> np.ndarray:
    return (_unscaled_weights(rows, _line_search_candidates(state)) ** 2).sum(axis=0)


def _select_best_step(costs: np.ndarray, state: dict) -> dict:
    candidates = _line_search_candidates(state)
    return {
        "series": candidates[
            :, (costs + RIDGE * len(candidates) * (candidates**2).sum(axis=0)).argmin()
        ]
    }
