"""Factor models that estimate the common market factor in returns and each symbol's exposure to it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.draws import DEFAULT_SEED
from marketframe.models.linear_algebra import CentredReturnMatrix
from marketframe.operators.bars import (
    MIN_RETURN_OBSERVATIONS,
    compute_intraday_returns,
    collect_return_histories,
)
from marketframe.operators.calendar import join_calendar
from marketframe.sources.scratch import checkpoint

# Lanczos block size (basis vectors added per pass over the symbols) and error tolerance for the eigenvector.
DIRECTIONS_PER_PASS = 32
FACTOR_TOLERANCE = 1e-4


def market_beta_model(bars: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the equal-weight market return to get ``alpha``, ``beta`` and ``residual_risk``."""
    returns = compute_intraday_returns(bars)
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("move").alias("market_move")
    )
    regression_stats = (
        join_calendar(returns, market_returns, "market_move")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("min(market_move) < max(market_move) AS market_varies"),
            F.expr("regr_intercept(move, market_move) AS alpha"),
            F.expr("regr_slope(move, market_move) AS beta"),
            F.expr("regr_syy(move, market_move) AS own_squares"),
            F.expr("regr_sxy(move, market_move) AS joint_squares"),
        )
    )
    return regression_stats.filter(
        f"observations >= {MIN_RETURN_OBSERVATIONS} AND market_varies"
    ).selectExpr(
        "symbol",
        "observations",
        "alpha",
        "beta",
        "sqrt(greatest(own_squares - beta * joint_squares, 0) / (observations - 2)) AS residual_risk",
    )


def market_factor_loadings(bars: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each symbol's ``loading`` on the first principal component of returns, and the component's ``explained_share``.

    The symbol covariance matrix grows quadratically with the number of symbols, so the component is computed
    over dates instead, giving the factor's time series. Each loading is a symbol's projection onto that series.
    """
    returns = CentredReturnMatrix(
        checkpoint(
            collect_return_histories(bars).filter(
                f"size(days) >= {MIN_RETURN_OBSERVATIONS}"
            )
        )
    )
    factor = _leading_eigenvector(returns, seed)
    projected = returns.with_row_values(
        score=lambda rows: rows @ factor, squares=lambda rows: (rows**2).sum(axis=1)
    )
    scores = checkpoint(projected.drop("days", "moves"))
    totals_sql = "struct(sum(score) AS score, sum(score * score) AS explained, sum(squares) AS squares)"
    return (
        scores.withColumn("total", scores.agg(F.expr(totals_sql)).scalar())
        .filter("total.squares > 0")
        .selectExpr(
            "symbol",
            "if(total.score < 0, -score, score) / sqrt(total.explained) AS loading",
            "total.explained / total.squares AS explained_share",
        )
    )


def _leading_eigenvector(returns: CentredReturnMatrix, seed: int) -> np.ndarray:
    """Compute the top eigenvector of the date-by-date Gram matrix by block Lanczos, one pass over the symbols per block."""
    n_dates = len(returns.calendar)
    basis = gram_basis = np.empty((n_dates, 0))
    block = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_dates, DIRECTIONS_PER_PASS))
    ).Q
    eigenvector = np.zeros(n_dates)
    while block.size:
        gram_block = returns.sum_over_rows(
            lambda rows, block=block: rows.T @ (rows @ block)
        )
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_block])
        eigenvalues, subspace_eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        eigenvector = basis @ subspace_eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_basis @ subspace_eigenvectors[:, -1] - eigenvalues[-1] * eigenvector
        )
        if len(eigenvalues) == n_dates or residual <= FACTOR_TOLERANCE * (
            eigenvalues[-1] - eigenvalues[-2]
        ):
            break
        for _ in range(2):
            gram_block = gram_block - basis @ (basis.T @ gram_block)
        singular_vectors, singular_values, _ = np.linalg.svd(
            gram_block, full_matrices=False
        )
        block = singular_vectors[:, singular_values > 1e-10 * eigenvalues[-1]]
    return eigenvector
