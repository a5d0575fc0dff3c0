"""Shared helpers for the embedding operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is nonzero and all its components are finite. Never returns null."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def group_by_column(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Yield each distinct value of a column with its rows. The column must not contain nulls."""
    for value in batch[column].unique():
        yield value.as_py(), batch.filter(pc.equal(batch[column], value))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid, equal-length vectors to the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def as_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Like ``as_matrix``, but L2-normalise each row, avoiding overflow and underflow."""
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix
