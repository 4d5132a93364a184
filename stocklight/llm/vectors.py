"""Validation, matrix conversion and normalization for embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from stocklight.llm.arrays import flatten_lists


def is_valid_embedding(embedding: Column | str = "embedding") -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    all_finite = forall(embedding, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        all_finite & exists(embedding, lambda component: component != 0), lit(False)
    )


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, min_dimensions: int = 0
) -> np.ndarray:
    """Stack embeddings into a float64 matrix, zero-padded to the longest vector and to at least ``min_dimensions``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    width = max(lengths.max(initial=0), min_dimensions)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows are first scaled by a power of two, which is exact, so squaring cannot overflow."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
