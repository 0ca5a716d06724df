"""Quantised embedding sketches for approximate similarity search, at an eighth of the original size.

A fixed rotation spreads each vector evenly across all dimensions, then each value is quantised to four
bits. Sketches underestimate the true cosine similarity by about 0.01, give or take a few thousandths.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
import pyarrow as pa

from larder.functions.vectors import DIMENSIONS

# Practical upper bound on the cosine similarity error between two sketches.
SKETCH_ERROR = 0.03

# Optimal step size of a 16-level uniform quantiser for a standard normal variable (Max, 1960).
_QUANTISATION_STEP = 0.335
_HALF_DIMENSIONS = DIMENSIONS // 2


@cache
def _build_rotation_matrix() -> np.ndarray:
    """Compose two randomised Hadamard transforms, scaled to express unit vectors in quantisation steps."""
    hadamard = reduce(
        np.kron,
        [np.array([[1, 1], [1, -1]], np.float32)] * (DIMENSIONS.bit_length() - 1),
    )
    first_signs, second_signs = np.random.default_rng(0).choice(
        np.array([-1, 1], np.float32), (2, DIMENSIONS, 1)
    )
    return (
        (first_signs * hadamard)
        @ (second_signs * hadamard)
        / (DIMENSIONS**0.5 * _QUANTISATION_STEP)
    )


def to_sketches(unit_vectors: np.ndarray) -> pa.Array:
    """Encode each L2-normalised row as a sketch."""
    levels = np.clip(
        unit_vectors.astype(np.float32) @ _build_rotation_matrix() + 8, 0, 15
    ).astype(np.uint8)
    packed = pa.py_buffer(
        levels[:, :_HALF_DIMENSIONS] << 4 | levels[:, _HALF_DIMENSIONS:]
    )
    return pa.Array.from_buffers(
        pa.binary(_HALF_DIMENSIONS), len(unit_vectors), [None, packed]
    ).cast(pa.binary())


def from_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode sketches into rotated unit vectors, comparable with each other but not with raw embeddings."""
    packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, _HALF_DIMENSIONS
    )
    matrix = np.hstack([packed >> 4, packed & 15]) - np.float32(7.5)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix
