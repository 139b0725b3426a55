"""Vectorized conversion of array columns between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
