"""Reading embedding columns into NumPy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a usable vector, and their vectors as doubles.

    Null, empty and zero vectors and vectors with null or non-finite
    components are left out, and so are those of another length than most.
    """
    lengths = np.array([len(v) if v.is_valid else 0 for v in column])
    if not lengths.any():
        return np.zeros(0, np.int64), np.zeros((0, 0))
    width = int(np.bincount(lengths[lengths > 0]).argmax())
    rows = np.flatnonzero(lengths == width)
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = flat.reshape(len(rows), width)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return rows[good], values[good]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in doubles.

    Sums run along the rows in a fixed order, so equal vectors get equal values."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
