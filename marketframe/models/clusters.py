"""K-means clustering of symbols by return and risk."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.draws import DEFAULT_SEED
from marketframe.operators.bars import MIN_RETURN_OBSERVATIONS, compute_intraday_returns
from marketframe.operators.partitioning import get_partition_count
from marketframe.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Grid cells per unit of asinh(z). A z-score is bounded by the square root of the number of symbols,
# so even a billion symbols span at most about 700 cells per axis.
GRID_DENSITY = 32
N_INIT = 24
MAX_ITERATIONS = 50

# K-means has converged once no centre moves by more than this many standard deviations in an iteration.
CONVERGENCE_TOLERANCE = 0.005


def symbol_risk_clusters(
    bars: DataFrame, n_clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each symbol a ``cluster_id`` from its standardised mean return and volatility. Ids increase with volatility.

    K-means is sensitive to initialisation, so Spark first aggregates the symbols into grid cells, runs many
    initialisations on the cells in parallel, and then refines the best result on all symbols. Neither
    step depends on partitioning, so results are reproducible.
    """
    profiles = checkpoint(
        compute_intraday_returns(bars)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("1 + avg(move) AS mean_factor"),
            F.expr("stddev_pop(move) AS volatility"),
        )
        .filter(f"moves >= {MIN_RETURN_OBSERVATIONS}")
        .drop("moves")
    )
    points = profiles.withColumns(
        _standardise_features(profiles, x="mean_factor", y="volatility")
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))

    centres = _best_initial_centres(points, n_clusters, seed)
    for _ in range(MAX_ITERATIONS):
        prev_centres = centres
        centres = _to_sorted_array(
            _group_means(points, _nearest_centre_id(centres)).toArrow()
        )[:, :2]
        if (
            centres.shape == prev_centres.shape
            and np.abs(centres - prev_centres).max() <= CONVERGENCE_TOLERANCE
        ):
            break
    else:
        log.warning("the clusters have not settled after %d steps", MAX_ITERATIONS)
    return points.select(
        *profiles.columns, _nearest_centre_id(centres).alias("cluster_id")
    )


def _standardise_features(profiles: DataFrame, **axes: str) -> dict[str, Column]:
    stat_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in axes.values()
    )
    stats = profiles.agg(*map(F.expr, stat_exprs)).first()
    return {
        axis: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for (axis, name), (mean, stddev) in zip(axes.items(), stats)
    }


def _best_initial_centres(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """Run the k-means initialisations on the grid cells as parallel tasks and return the lowest-cost centres."""

    def run_k_means(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        cells, weights = np.hsplit(_to_sorted_array(table), [2])
        rng = np.random.default_rng([seed, key[0].as_py()])
        centres = _weighted_k_means(
            cells, weights[:, 0], min(n_clusters, len(cells)), rng
        )
        cost = _squared_distances(cells, centres).min(axis=1) @ weights
        return pa.table(
            {"cost": cost, "centres": [_sort_by_volatility(centres).tolist()]}
        )

    cells = _group_means(
        points, *(F.expr(f"floor({GRID_DENSITY} * asinh({axis}))") for axis in "xy")
    )
    cells_by_init = cells.selectExpr("*", f"explode(sequence(1, {N_INIT})) AS start")
    cells_by_init = cells_by_init.repartition(
        min(N_INIT, get_partition_count(points)), "start"
    ).groupBy("start")
    results = cells_by_init.applyInArrow(
        run_k_means, "cost DOUBLE, centres ARRAY<ARRAY<DOUBLE>>"
    )
    return np.array(results.orderBy("cost", "centres").first().centres)


def _group_means(points: DataFrame, *group_keys: Column) -> DataFrame:
    agg_exprs = "avg(x) AS x", "avg(y) AS y", "double(count(*)) AS size"
    return (
        points.groupBy(*group_keys)
        .agg(*map(F.expr, agg_exprs))
        .select("x", "y", "size")
    )


def _to_sorted_array(means: pa.Table) -> np.ndarray:
    return _sort_by_volatility(
        np.column_stack([means[name].to_numpy() for name in ("x", "y", "size")])
    )


def _sort_by_volatility(points: np.ndarray) -> np.ndarray:
    return points[np.lexsort((points[:, 0], points[:, 1]))]


def _nearest_centre_id(centres: np.ndarray) -> Column:
    distance_structs = (
        f"struct(pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2), {index} AS id)"
        for index, (x, y) in enumerate(centres.tolist())
    )
    return F.expr(f"array_min(array({', '.join(distance_structs)})).id")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means on the grid cells from one k-means++ initialisation, until convergence or ``MAX_ITERATIONS``."""
    centres = np.empty((0, 2))
    sampling_weights = weights
    for _ in range(n_clusters):
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        assignments = _squared_distances(points, centres).argmin(axis=1)
        member_weights = (np.unique(assignments)[:, None] == assignments) * weights
        prev_centres = centres
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(centres, prev_centres):
            break
    return centres
