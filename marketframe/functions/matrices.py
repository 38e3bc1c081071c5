"""Convert Arrow list columns to NumPy matrices for linear algebra on each task's subset of symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_return_matrix(
    histories: pa.Table | pa.RecordBatch,
    calendar: np.ndarray | None = None,
    missing: float = 0.0,
) -> np.ndarray:
    """Build a return matrix with one row per history and one column per day of the sorted ``calendar``.

    Each history has parallel lists ``days`` and ``moves``. The calendar defaults to the distinct days in ``histories``.
    """
    days = pc.list_flatten(histories["days"]).to_numpy()
    if calendar is None:
        calendar = np.unique(days)
    row_indices = np.repeat(
        np.arange(len(histories)), pc.list_value_length(histories["days"]).to_numpy()
    )
    matrix = np.full((len(histories), len(calendar)), missing)
    matrix[row_indices, np.searchsorted(calendar, days)] = pc.list_flatten(
        histories["moves"]
    ).to_numpy()
    return matrix


def centre_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean. A constant row becomes exactly zero."""
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)
