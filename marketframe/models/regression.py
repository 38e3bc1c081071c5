"""Linear and logistic regression for a small number of features.

A Newton step needs only sums over the rows, so each step runs as a single code-generated aggregation.
Rows are never assembled into vectors or cached, and the fitted model is a plain column expression.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_ITERATIONS = 25

# Fitting stops after a step that improves the mean loss by less than this.
TOLERANCE = 1e-7


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit least squares in one pass and return the prediction of ``label``, or 0 if ``train`` is empty."""
    step, _ = _newton_step(
        train.selectExpr("*", f"{label} AS residual", "1D AS curvature"), features
    )
    return _linear_predictor(features, step)


def fit_logistic(
    train: DataFrame, features: Sequence[str], label: str, ridge: float = 1.0
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is 1, or 0.5 if ``train`` is empty.

    Features should have roughly unit scale. The ``ridge`` penalty then keeps the weights finite even if all labels are equal.
    """
    weights = np.zeros(len(features) + 1)
    for _ in range(MAX_ITERATIONS):
        scored = train.withColumn(
            "fitted", _sigmoid(_linear_predictor(features, weights))
        )
        residuals = scored.selectExpr(
            "*", f"{label} - fitted AS residual", "fitted * (1 - fitted) AS curvature"
        )
        step, loss_reduction = _newton_step(residuals, features, ridge, weights)
        weights = weights + step
        if loss_reduction < TOLERANCE:
            break
    else:
        log.warning(
            "the logistic fit of %s has not settled after %d steps",
            label,
            MAX_ITERATIONS,
        )
    return _sigmoid(_linear_predictor(features, weights))


def _newton_step(
    df: DataFrame,
    features: Sequence[str],
    ridge: float = 0.0,
    weights: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Return the intercept and slope updates and the estimated mean loss reduction, given ``residual`` and ``curvature``."""
    terms = ["1", *features]
    gradient_sql = ", ".join(f"coalesce(sum(residual * {term}), 0)" for term in terms)
    hessian_sql = ", ".join(
        f"coalesce(sum(curvature * {term_i} * {term_j}), 0)"
        for term_i in terms
        for term_j in terms
    )
    count, gradient, hessian = df.selectExpr(
        "count(*)", f"array({gradient_sql})", f"array({hessian_sql})"
    ).first()
    gradient = np.array(gradient) - ridge * weights
    hessian = np.reshape(hessian, (len(terms), len(terms))) + ridge * np.eye(len(terms))
    step = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
    return step, step @ gradient / (2 * max(count, 1))


def _linear_predictor(features: Sequence[str], weights: np.ndarray) -> Column:
    intercept, *slopes = weights.tolist()
    return sum(
        (F.col(name) * slope for name, slope in zip(features, slopes)), F.lit(intercept)
    )


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))
