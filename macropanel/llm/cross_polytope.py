"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_SCORES_PER_BATCH = 2**20


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform per column in O(n log n). Column length must be a power of two."""
    num_rows, num_cols = matrix.shape
    for level in range(num_rows.bit_length() - 1):
        upper, lower = matrix.reshape(2**level, 2, -1).swapaxes(0, 1)
        matrix = np.stack([upper + lower, upper - lower], axis=1)
    return matrix.reshape(num_rows, num_cols) / np.sqrt(num_rows)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH for vectors of length ``dimension``, using ``tables`` independent tables of at least ``min_cells`` cells.

    Each hash function rotates a unit vector with random sign flips and Hadamard transforms, then picks the nearest
    signed axis. A table concatenates enough hashes to reach its cell count; the last may use a subset of the axes.
    """

    dimension: int
    tables: int
    min_cells: int = 1
    seed: int = 0

    @property
    def _width(self) -> int:
        return 2 ** (self.dimension - 1).bit_length()

    @property
    def cells(self) -> int:
        """The number of cells (hash buckets) per table."""
        return max(2 * self._width, 2 ** (self.min_cells - 1).bit_length())

    def _axis_scores(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield every vector's inner product with each signed axis, one array per hash function in the table."""
        rng = np.random.default_rng([self.seed, table])
        remaining_cells = self.cells
        while remaining_cells > 1:
            rotated = np.pad(
                unit_vectors.T, ((0, self._width - self.dimension), (0, 0))
            )
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, self._width, 1)):
                rotated = hadamard_transform(rotated * signs)
            num_axes = min(self._width, remaining_cells // 2)
            remaining_cells //= 2 * num_axes
            yield np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T

    def _best_cells(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        cells = np.full((len(unit_vectors), 1), table)
        cell_scores = np.zeros((len(unit_vectors), 1))
        for axis_scores in self._axis_scores(unit_vectors, table):
            scores = (cell_scores[:, :, None] + axis_scores[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_k = (
                scores.argmax(1)[:, None]
                if num_probes == 1
                else np.argsort(-scores, kind="stable")[:, :num_probes]
            )
            prefix_idx, axis_idx = np.divmod(top_k, axis_scores.shape[1])
            cells = (
                np.take_along_axis(cells, prefix_idx, 1) * axis_scores.shape[1]
                + axis_idx
            )
            cell_scores = np.take_along_axis(scores, top_k, 1)
        return cells

    def probe(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` nearest cells per table for each non-zero vector, starting with its own cell.

        Cell IDs are unique across tables.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        batch_size = max(1, _SCORES_PER_BATCH // (2 * self._width * num_probes))
        return np.block(
            [
                [
                    self._best_cells(
                        unit_vectors[i : i + batch_size], table, num_probes
                    )
                    for table in range(self.tables)
                ]
                for i in range(0, len(unit_vectors), batch_size)
            ]
        )
