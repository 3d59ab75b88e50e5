"""Validate vector columns and convert between Arrow arrays and NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, size


def is_valid_vector(vector_col: str) -> Column:
    """Check whether a vector is non-null, non-empty and contains only finite values."""
    all_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return (size(vector_col) > 0) & all_finite


def is_nonzero_vector(vector_col: str) -> Column:
    """Check whether a vector has at least one nonzero element."""
    return exists(vector_col, lambda x: x != 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of float64 lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, using 1 for all-zero rows to avoid division by zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where(norms > 0, norms, 1.0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / safe_row_norms(matrix)[:, None]
