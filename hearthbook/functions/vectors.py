"""Arrow and NumPy helpers for running matrix operations on columns of fixed-length arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func` as an Arrow UDF, marked nondeterministic so Spark does not inline it into filters and rerun it."""
    return F.arrow_udf(lambda values: func(values), return_type).asNondeterministic()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted column indices of each row's top `k` scores, or all indices if there are at most `k`."""
    if (k := min(k, scores.shape[1])) == 1:
        return scores.argmax(axis=1)[:, None]
    # Copy the slice, since a view would keep the full index array in memory for as long as the result is used.
    return np.argpartition(scores, -k, axis=1)[:, -k:].copy()
