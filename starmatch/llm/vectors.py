"""Helpers for embeddings stored as Spark arrays and NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all of its elements are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each element by ``scale`` and round down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def vectors_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding them to ``width``. The vectors must be non-null."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
