"""Conversions between Arrow list arrays and NumPy matrices, for the few steps that run in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Requires one or more lists of equal length."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
