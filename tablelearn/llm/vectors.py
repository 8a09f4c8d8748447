"""Embedding arrays as checked NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def unit_rows(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that hold a usable vector, and those vectors scaled to length one in double precision.

    A vector is usable if it is neither null nor zero and has no null or non-finite component.
    """
    rows, vectors = [], []
    for i, value in enumerate(lists):
        if not value.is_valid or not len(value.values) or value.values.null_count:
            continue
        x = value.values.to_numpy().astype(np.float64)
        largest = np.abs(x).max()
        if np.isfinite(largest) and largest > 0:
            x = x / largest  # keeps the squares of very large and very small components in range
            rows.append(i)
            vectors.append(x / np.sqrt(x @ x))
    return np.array(rows, dtype=np.int64), vectors
