"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is rotated and assigned to the nearest signed axis. The rotation is three passes of
random sign flips and a fast Hadamard transform, which costs O(d log d) instead of O(d^2).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from larder.llm.words import extend_hash

# Buckets whose ids differ only in this many low bits form a bucket group and are often probed together.
BUCKET_GROUP_BITS = 5

_ROTATION_PASSES = 3
# Fewer axes would allow too few distinct rotations.
_MIN_AXES = 16
_VECTOR_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 16_384


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    n_rows, n_columns = columns.shape
    columns = np.ascontiguousarray(columns * n_rows**-0.5)
    for level in range(n_rows.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, n_columns << level).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return columns


def project_to_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Map vectors to unit vectors with one extra dimension, so that angles reflect Euclidean distances.

    This is the inverse stereographic projection. Vectors with norm `scale` keep their direction.
    """
    scaled = np.clip(vectors / scale, -1e100, 1e100)
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)[:, None]
    return np.hstack([2 * scaled, squared_norms - 1]) / (squared_norms + 1)


def _select_lowest_cost(
    costs: np.ndarray, cells: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    best = (
        costs.argmin(axis=1)[:, None]
        if k == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(costs, best, 1), np.take_along_axis(
        np.broadcast_to(cells, costs.shape), best, 1
    )


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Independent hash `tables` of 2 ** `bits` cells each, for vectors with a norm of about `scale`."""

    tables: int
    bits: int
    scale: float = 1.0
    seed: int = 0

    def _axis_costs(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cost of probing each signed axis relative to the nearest one, for each polytope in the table."""
        n_axes = max(_MIN_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        padded = np.zeros((n_axes, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -n_axes.bit_length()):
            rotated = padded
            for _ in range(_ROTATION_PASSES):
                rotated = hadamard_transform(
                    rotated * rng.choice(np.float32([-1, 1]), (n_axes, 1))
                )
            # The last polytope may use fewer axes, so that the table has exactly 2 ** bits cells.
            truncated = rotated[: 1 << (remaining_bits - 1)].T
            similarities = np.hstack([truncated, -truncated])
            yield (similarities.max(axis=1, keepdims=True) - similarities) ** 2

    def _probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        unit_vectors = project_to_sphere(vectors, self.scale)
        buckets = []
        for table in range(self.tables):
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            cells = np.zeros((len(unit_vectors), 1), np.int64)
            for axis_costs in self._axis_costs(unit_vectors, table):
                n_signed_axes = axis_costs.shape[1]
                best_axis_costs, best_axes = _select_lowest_cost(
                    axis_costs, np.arange(n_signed_axes), probes
                )
                costs, cells = _select_lowest_cost(
                    (costs[:, :, None] + best_axis_costs[:, None]).reshape(
                        len(unit_vectors), -1
                    ),
                    (cells[:, :, None] * n_signed_axes + best_axes[:, None]).reshape(
                        len(unit_vectors), -1
                    ),
                    probes,
                )
            groups, slots = np.divmod(cells, 1 << BUCKET_GROUP_BITS)
            buckets.append(
                extend_hash(groups, np.array([table << 32 | vectors.shape[1]]))
                << BUCKET_GROUP_BITS
                | slots
            )
        return np.stack(buckets, axis=1)

    def buckets(
        self, vectors: np.ndarray, probes: int = 1
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the `probes` buckets most likely to hold each vector's neighbours per table, its own bucket first.

        Results are yielded one slice of vectors at a time to limit memory use when `probes` is large.
        """
        batch_size = max(1, min(_VECTOR_BATCH_SIZE, _PROBE_BATCH_SIZE // probes))
        for start in range(0, len(vectors), batch_size):
            yield slice(start, start + batch_size), self._probe(
                vectors[start : start + batch_size], probes
            )
