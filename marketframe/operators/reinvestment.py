"""Monte Carlo simulation of a fund that exits on stop-losses and plateaus and reinvests in random stocks.

A position's exit date depends only on its symbol and entry date, so it is precomputed once per price. The
calendar is then processed in date chunks (``stretch``) whose prices fit in one task. For each chunk, the
open positions (``stakes``) of all trials are partitioned across tasks in blocks, with the chunk's prices
replicated to each task, and simulated to the end of the chunk. Only open positions carry over to the next
chunk; nothing is stored per sale and trial.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.functions.draws import DEFAULT_SEED, random_uint32_array
from marketframe.functions.percentiles import percentile_columns
from marketframe.operators.bars import SYMBOL_WINDOW_SPEC, get_closing_prices
from marketframe.operators.holdings import (
    MEMBERS_PER_TASK,
    filter_funded_portfolios,
    explode_portfolio_members,
    with_period_bounds,
)
from marketframe.operators.partitioning import lookup_join, salted_join
from marketframe.operators.portfolios import with_plateau_flag
from marketframe.operators.ranking import with_running_totals
from marketframe.session import changed_settings
from marketframe.sources.scratch import passing_folder, new_scratch_path

# A chunk is shortened if its date count times the symbol count would exceed PRICES_PER_STRETCH.
DATES_PER_CHUNK = 128
PRICES_PER_STRETCH = 16_000_000

STAKES_PER_BLOCK = 200_000
STAKES_PER_TASK = 32_000_000

# Sentinel epoch day for a position that is never sold.
NEVER = 2**31 - 1

SIMULATION_SETTINGS = {
    # Every step is materialized, so Spark can clean up its shuffle files immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    # A row holds a whole history or block, so Parquet must not buffer many of them.
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.block.size": str(16 * 2**20),
}


class _DateChunk(NamedTuple):
    """Consecutive trading dates as epoch days and strings. ``until`` is the first epoch day of the next chunk."""

    days: list[int]
    dates: list[str]
    until: int


def reinvestment_trials(
    portfolios: DataFrame,
    bars: DataFrame,
    trials: int = 100,
    seed: int = DEFAULT_SEED,
    stop_ratio: float = 0.9,
    patience: int = 20,
) -> DataFrame:
    """Return the reinvestment count and final value distribution of each funded portfolio with a priced member.

    The fund is split equally across the members priced in the period. Each position is sold as in
    ``find_stop_loss_plateau_exits`` and immediately reinvested in a symbol sampled from all those priced
    that day, until the period ends.
    """
    if trials < 1 or patience < 1:
        raise ValueError("trials and patience must be at least 1")
    spark = bars.sparkSession
    output_path = new_scratch_path(spark, "rows")
    with changed_settings(spark, SIMULATION_SETTINGS), ExitStack() as cleanup_stack:
        histories = _materialize_to_scratch(
            _build_price_histories(bars, stop_ratio, patience), cleanup_stack
        )
        positions = _materialize_to_scratch(
            _build_initial_positions(portfolios, histories), cleanup_stack
        )
        unsold_totals = (
            positions.where("sale_day >= end_day")
            .groupBy("portfolio_id")
            .agg(F.expr("sum(held_value) AS value"), F.expr("count(*) AS stake_count"))
            .selectExpr("*", "0L AS reinvestments", _explode_trials_expr(trials))
        )
        unsold_totals.write.parquet(output_path)
        _simulate_trials(
            positions.where("sale_day < end_day").drop("held_value"),
            histories,
            trials,
            seed,
            output_path,
        )
    return (
        spark.read.schema(unsold_totals.schema)
        .parquet(output_path)
        .groupBy("portfolio_id", "trial")
        .agg(
            F.expr("sum(value) / sum(stake_count) AS value"),
            F.expr("sum(reinvestments) AS reinvestments"),
        )
        .groupBy("portfolio_id")
        .agg(
            F.expr("sum(reinvestments) AS reinvestments"),
            F.expr("avg(value) AS mean_value"),
            F.expr("min(value) AS worst_value"),
            *percentile_columns("value"),
        )
    )


def _build_price_histories(
    bars: DataFrame, stop_ratio: float, patience: int
) -> DataFrame:
    """Collect each symbol's history into ``whole``: parallel arrays of entry date, price and ``sale_day``."""
    desc_window = "(PARTITION BY symbol ORDER BY trade_date DESC)"
    flagged_prices = (
        with_plateau_flag(get_closing_prices(bars), patience)
        .withColumn("place", F.expr(f"row_number() OVER ({SYMBOL_WINDOW_SPEC}) - 1"))
        .withColumn(
            "plateau",
            F.expr(f"min(if(levels_off, place, NULL)) OVER {desc_window} + {patience}"),
        )
    )
    histories = flagged_prices.groupBy("symbol").agg(
        F.expr(
            "sort_array(collect_list(struct(place, trade_date, adj_close, plateau))) AS history"
        )
    )
    candidate_indices = (
        "sequence(bought.place, least(bought.plateau, size(history) - 1))"
    )
    stop_condition = (
        f"history[later].adj_close <= {float(stop_ratio)}D * bought.adj_close"
    )
    exits = f"filter({candidate_indices}, later -> later > bought.place AND (later = bought.plateau OR {stop_condition}))"
    sale_days = f"transform(history, bought -> coalesce(unix_date(get(history, get({exits}, 0)).trade_date), {NEVER}))"
    return histories.selectExpr(
        "symbol",
        f"struct(history.trade_date, history.adj_close, {sale_days} AS sale_day) AS whole",
    )


def _build_initial_positions(portfolios: DataFrame, histories: DataFrame) -> DataFrame:
    """Build one position per priced member, with its ``shares``, ``sale_day`` and value if never sold.

    Each position is sized as if it received the whole fund. ``symbol_no`` is the symbol's index among all
    symbols in sorted order. Positions with the same ``team`` key are assigned to the same block.
    """
    ranked = with_running_totals(
        histories.selectExpr("symbol", "0 AS market"), "market", ["symbol"]
    )
    members = salted_join(
        explode_portfolio_members(filter_funded_portfolios(portfolios)),
        histories,
        "symbol",
        "portfolio_id",
    )
    priced_members = with_period_bounds(members).where("day_count > 0")
    positions = priced_members.selectExpr(
        "symbol",
        "portfolio_id",
        f"xxhash64(portfolio_id, member_no div {MEMBERS_PER_TASK}) AS team",
        "unix_date(end_date) AS end_day",
        "whole.sale_day[skipped] AS sale_day",
        "fund / whole.adj_close[skipped] AS shares",
        "0 AS reinvestments",
        "fund * (whole.adj_close[skipped + day_count - 1] / whole.adj_close[skipped]) AS held_value",
    )
    symbol_indices = ranked.selectExpr("symbol", "int(running_count - 1) AS symbol_no")
    return lookup_join(positions, symbol_indices, ["symbol"]).drop("symbol")


def _simulate_trials(
    stakes: DataFrame, histories: DataFrame, trials: int, seed: int, output_path: str
) -> None:
    """Simulate each position and trial from first sale to period end, appending the results to ``output_path``."""
    if not (position_count := stakes.count()):
        return
    symbol_count = histories.count()
    chunks = _build_date_chunks(histories, symbol_count)
    block_count = math.ceil(position_count / STAKES_PER_BLOCK)

    # Prices are replicated to every task, so use only as many tasks as the cores or position count require.
    cores = stakes.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        min(cores, trials * block_count),
        math.ceil(position_count * trials / STAKES_PER_TASK),
    )
    # A trial's blocks share random draws, so colocate them unless there are more tasks than trials.
    task_id = F.expr(
        f"(trial + {trials} * (block % {math.ceil(task_count / trials)})) % {task_count}"
    )
    all_task_ids = F.expr(f"explode(sequence(0, {task_count - 1}))")

    with ExitStack() as cleanup_stack, ExitStack() as previous_chunk_stack:
        prices = _materialize_to_scratch(
            _get_chunk_prices(histories, chunks), cleanup_stack, "stretch"
        )
        carryover_blocks = None
        for chunk_id, chunk in enumerate(chunks):
            new_blocks = (
                stakes.where(
                    f"sale_day >= {chunk.days[0]} AND sale_day < {chunk.until}"
                )
                .selectExpr(
                    "* EXCEPT (team)", f"int(pmod(team, {block_count})) AS block"
                )
                .groupBy("block")
                .applyInArrow(_serialize_block, "block INT, stakes BINARY")
                .selectExpr("*", _explode_trials_expr(trials))
            )
            open_blocks = (
                new_blocks
                if carryover_blocks is None
                else new_blocks.union(carryover_blocks)
            ).withColumn("task", task_id)
            replicated_prices = prices.where(f"stretch = {chunk_id}").withColumn(
                "task", all_task_ids
            )
            partitioned_df = replicated_prices.unionByName(
                open_blocks, allowMissingColumns=True
            ).repartitionById(task_count, "task")
            with ExitStack() as chunk_stack:
                results = _materialize_to_scratch(
                    _simulate_chunk(partitioned_df, stakes, chunk, symbol_count, seed),
                    chunk_stack,
                )
                previous_chunk_stack.close()
                previous_chunk_stack.enter_context(chunk_stack.pop_all())
            results.where("block IS NULL").drop("block", "stakes").write.mode(
                "append"
            ).parquet(output_path)
            carryover_blocks = results.where("block IS NOT NULL").select(
                *new_blocks.columns
            )


def _build_date_chunks(histories: DataFrame, symbol_count: int) -> list[_DateChunk]:
    calendar = (
        histories.selectExpr("explode(whole.trade_date) AS day").dropna().distinct()
    )
    days, dates = map(
        list,
        zip(*sorted(calendar.selectExpr("unix_date(day)", "string(day)").collect())),
    )
    chunk_size = max(1, min(DATES_PER_CHUNK, PRICES_PER_STRETCH // symbol_count))
    return [
        _DateChunk(
            days[start : start + chunk_size], dates[start : start + chunk_size], until
        )
        for start, until in zip(
            range(0, len(days), chunk_size), [*days[chunk_size::chunk_size], NEVER]
        )
    ]


def _get_chunk_prices(histories: DataFrame, chunks: list[_DateChunk]) -> DataFrame:
    """Return one row per chunk and symbol with its history slice (possibly empty) and last preceding price."""
    bounds = [
        dict(stretch=chunk_id, low=chunk.days[0], high=chunk.days[-1])
        for chunk_id, chunk in enumerate(chunks)
    ]
    periods = histories.sparkSession.createDataFrame(
        pa.Table.from_pylist(bounds)
    ).selectExpr(
        "stretch",
        "date_from_unix_date(low - 1) AS start_date",
        "date_from_unix_date(high + 1) AS end_date",
    )
    return with_period_bounds(histories.crossJoin(F.broadcast(periods))).selectExpr(
        "symbol",
        "get(whole.adj_close, skipped - 1) AS earlier_price",
        "transform(slice(whole.trade_date, skipped + 1, day_count), day -> unix_date(day)) AS days",
        "slice(whole.adj_close, skipped + 1, day_count) AS prices",
        "slice(whole.sale_day, skipped + 1, day_count) AS sale_days",
        "stretch",
    )


def _simulate_chunk(
    partitioned_df: DataFrame,
    stakes: DataFrame,
    stretch: _DateChunk,
    symbol_count: int,
    seed: int,
) -> DataFrame:
    """Simulate one chunk, returning each trial's open blocks and closed-position totals (null ``block``)."""
    totals_template = stakes.selectExpr(
        "portfolio_id", "0D AS value", "0L AS stake_count", "0L AS reinvestments"
    )
    schema = totals_template.unionByName(
        partitioned_df.select("block", "stakes", "trial"), allowMissingColumns=True
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def align_to_schema(rows: pa.Table, trial: int) -> list[pa.RecordBatch]:
        input_columns = dict(
            zip(rows.column_names, rows.columns), trial=pa.repeat(trial, len(rows))
        )
        columns = {
            field.name: input_columns.get(field.name, pa.nulls(len(rows)))
            for field in arrow_schema
        }
        return pa.table(columns).cast(arrow_schema).to_batches()

    def simulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = _PriceMatrices(stretch, symbol_count, seed)
        for batch in batches:
            matrices.add_symbols(batch.filter(batch["trial"].is_null()))
            for row in (
                batch.select(["trial", "block", "stakes"]).drop_null().to_pylist()
            ):
                open_positions, closed_totals = matrices.trade(
                    pa.ipc.open_stream(row["stakes"]).read_all(), row["trial"]
                )
                yield from align_to_schema(closed_totals, row["trial"])
                if len(open_positions):
                    yield from align_to_schema(
                        _serialize_block((row["block"],), open_positions), row["trial"]
                    )

    # Price rows have a null trial, so they sort first, in symbol_no order.
    return partitioned_df.sortWithinPartitions("trial", "symbol").mapInArrow(
        simulate_partition, schema
    )


class _PriceMatrices:
    """Task-local price matrices for one date chunk, with a row per symbol and a column per date."""

    def __init__(self, stretch: _DateChunk, symbol_count: int, seed: int) -> None:
        self.stretch, self.seed = stretch, seed
        self.days = np.array(stretch.days, np.int32)
        self.labels: list[str] = []
        shape = symbol_count, len(self.days)
        self.priced = np.zeros(shape, bool)
        self.last_price = np.zeros(shape)
        self.sale_day = np.zeros(shape, np.int32)
        self.drawn = np.zeros(shape, np.int32)
        self.drawn_trial = None

    def add_symbols(self, rows: pa.RecordBatch) -> None:
        """Load the next batch of ``_get_chunk_prices`` rows, forward-filling missing prices."""
        row_slice = slice(len(self.labels), len(self.labels) + len(rows))
        self.labels += [
            "" if symbol is None else f"{symbol}|"
            for symbol in rows["symbol"].to_pylist()
        ]
        indices = pc.list_parent_indices(rows["days"]).to_numpy(), np.searchsorted(
            self.days, rows["days"].flatten()
        )
        has_price = self.priced[row_slice]
        prices = self.last_price[row_slice]
        prices[:, 0] = rows["earlier_price"]
        has_price[indices], prices[indices] = True, rows["prices"].flatten()
        prices[:] = np.take_along_axis(
            prices,
            np.maximum.accumulate(has_price * np.arange(len(self.days)), axis=1),
            1,
        )
        self.sale_day[row_slice][indices] = rows["sale_days"].flatten()

    def trade(self, stakes: pa.Table, trial: int) -> tuple[pa.Table, pa.Table]:
        """Execute the chunk's trades and return the open positions and per-portfolio totals of the closed ones."""
        column_names = "symbol_no", "sale_day", "shares", "reinvestments", "end_day"
        state = {name: stakes[name].to_numpy().copy() for name in column_names}
        symbol, sale_day, shares, reinvestments, end_day = state.values()
        cutoff_day = np.minimum(end_day, self.stretch.until)
        pending = np.flatnonzero(sale_day < cutoff_day)
        while pending.size:
            sold_symbols = symbol[pending]
            day = np.searchsorted(self.days, sale_day[pending])
            bought_symbols = self._bought(trial, sold_symbols, day)
            shares[pending] = (
                shares[pending]
                * self.last_price[sold_symbols, day]
                / self.last_price[bought_symbols, day]
            )
            symbol[pending], sale_day[pending] = (
                bought_symbols,
                self.sale_day[bought_symbols, day],
            )
            reinvestments[pending] += 1
            pending = pending[sale_day[pending] < cutoff_day[pending]]

        stakes, is_closed = (
            pa.table({"portfolio_id": stakes["portfolio_id"], **state}),
            end_day <= self.stretch.until,
        )
        values = (
            shares[is_closed]
            * self.last_price[
                symbol[is_closed], np.searchsorted(self.days, end_day[is_closed]) - 1
            ]
        )
        closed_by_portfolio = (
            stakes.filter(is_closed)
            .append_column("value", [values])
            .group_by("portfolio_id", use_threads=False)
        )
        totals = closed_by_portfolio.aggregate(
            [("value", "sum"), ("value", "count"), ("reinvestments", "sum")]
        )
        return stakes.filter(~is_closed), totals.rename_columns(
            ["portfolio_id", "value", "stake_count", "reinvestments"]
        )

    @cached_property
    def _choices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of the priced symbols concatenated in date order, with each date's offset and count."""
        counts = self.priced.sum(axis=0)
        symbols = np.concatenate(
            [np.flatnonzero(column).astype(np.int32) for column in self.priced.T]
        )
        return symbols, np.cumsum(counts) - counts, counts

    def _bought(
        self, trial: int, sold_symbols: np.ndarray, day: np.ndarray
    ) -> np.ndarray:
        """Sample the symbol to reinvest each sale in. Draws are cached by symbol and date within a trial."""
        if trial != self.drawn_trial:
            self.drawn[:], self.drawn_trial = -1, trial
        flat_indices = np.ravel_multi_index((sold_symbols, day), self.drawn.shape)
        rows, columns = np.divmod(
            np.unique_counts(flat_indices[self.drawn.take(flat_indices) < 0]).values,
            len(self.days),
        )
        labels, dates = self.labels, self.stretch.dates
        sale_keys = [
            labels[row] + dates[column]
            for row, column in zip(rows.tolist(), columns.tolist())
        ]
        symbols, offsets, counts = self._choices
        self.drawn[rows, columns] = symbols[
            offsets[columns]
            + random_uint32_array(self.seed, trial, sale_keys) % counts[columns]
        ]
        return self.drawn.take(flat_indices)


def _serialize_block(key: tuple, stakes: pa.Table) -> pa.Table:
    """Serialize positions to one row holding the ``block`` ID and a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, stakes.schema, options=options) as writer:
        writer.write_table(stakes)
    return pa.table(
        {"block": pa.array(key, pa.int32()), "stakes": [sink.getvalue().to_pybytes()]}
    )


def _materialize_to_scratch(
    df: DataFrame, cleanup_stack: ExitStack, *partition_by: str
) -> DataFrame:
    """Materialize ``df`` in a new scratch directory that is deleted when ``cleanup_stack`` closes."""
    path = cleanup_stack.enter_context(passing_folder(df.sparkSession))
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _explode_trials_expr(trials: int) -> str:
    return f"explode(sequence(0, {trials - 1})) AS trial"
