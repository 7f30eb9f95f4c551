"""Matrix operations on fixed-length array columns, vectorized over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import cohortlab

# Pickle the few functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(cohortlab)

Kernel = Callable[[np.ndarray], np.ndarray]


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a read-only matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy()
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def map_rows(
    kernel: Kernel, vectors: Column | str, element_type: str = "double"
) -> Column:
    """Apply ``kernel`` to an array column as an Arrow UDF. It must map a matrix to one with the same row count."""

    def apply(batch: pa.Array) -> pa.Array:
        return from_matrix(kernel(to_matrix(batch)))

    return F.arrow_udf(apply, f"array<{element_type}>")(vectors)


def squared_length(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
