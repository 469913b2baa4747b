"""Spark and NumPy helpers for embedding columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
)


def is_valid_vector(column: str) -> Column:
    """Check that a vector is not null, empty or all zeros, and contains no null, NaN or infinite values."""
    # Spark orders NaN above all other numbers, so checking the min and max covers every component.
    max_abs = greatest(F.abs(array_max(column)), F.abs(array_min(column)))
    return coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & ~exists(column, isnull), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padding them to `dim` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
