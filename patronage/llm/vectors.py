"""Helpers for embedding vectors in Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: str) -> Column:
    """Check that the vector is non-null and non-zero, and has no null or non-finite components."""
    all_finite = F.forall(
        vector,
        lambda component: component.isNotNull() & (F.abs(component) < float("inf")),
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that its squares do not overflow or underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.vecdot(left, left), np.vecdot(right, right)))
    )
