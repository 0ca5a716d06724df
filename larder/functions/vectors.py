"""Embedding utilities. A valid embedding has exactly `DIMENSIONS` finite values, not all of them zero."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
VECTORS_PER_SLICE = 256


def vector_norm(embedding: Column | str) -> Column:
    """Return the L2 norm in double precision, or null if any element is null."""
    return F.sqrt(
        F.aggregate(embedding, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def embedding_status(dimensions: Column, norm: Column) -> Column:
    """Validate an embedding's size and norm, returning the rejection reason or 'indexed' if it is valid."""
    return (
        F.when(dimensions.isNull(), "missing")
        .when(dimensions != DIMENSIONS, "wrong_size")
        .when(norm == 0, "zero")
        .when(norm < float("inf"), "indexed")
        .otherwise("not_finite")
    )


def slice_vector_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about 1 MB of embeddings.

    Spark sends up to 10,000 rows per batch, and the derived matrices are many times larger than the input.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_PER_SLICE):
            yield batch.slice(start, VECTORS_PER_SLICE)


def extract_valid_vectors(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid embeddings and a matrix with one row for each."""
    candidate_indices = np.flatnonzero(
        embeddings.value_lengths().fill_null(0).to_numpy() == DIMENSIONS
    )
    matrix = (
        embeddings.take(candidate_indices)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, DIMENSIONS)
    )
    is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return candidate_indices[is_valid], matrix[is_valid]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def to_millionths(cosines: np.ndarray) -> np.ndarray:
    """Round cosine similarities to integer millionths, so floating-point noise doesn't break ties in comparisons."""
    return np.trunc(cosines * 1e6 + np.copysign(0.5, cosines)).astype(np.int64)


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_vector_batches(batches):
        valid_indices, matrix = extract_valid_vectors(batch["embedding"])
        unit_vectors = pa.FixedSizeListArray.from_arrays(
            normalise_rows(matrix).ravel(), DIMENSIONS
        )
        yield batch.drop_columns("embedding").take(valid_indices).append_column(
            "unit", unit_vectors.cast(pa.list_(pa.float64()))
        )


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Keep rows with a valid `embedding` and replace it with `unit`, the L2-normalised vector as doubles."""
    return df.mapInArrow(
        _normalise_batches,
        df.withColumn("unit", F.lit(None).cast("array<double>"))
        .drop("embedding")
        .schema,
    )
