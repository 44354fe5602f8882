"""Utilities for converting vectors to matrices and partitioning them into overlapping clusters."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 2048
_CONVERGENCE_TOLERANCE = 1e-3


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_scaled_float64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so that squaring cannot overflow."""
    vectors = as_matrix(column).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and cast them to float32, which is precise enough for candidate generation."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


@dataclass(frozen=True)
class Cells:
    """Clusters defined by the Cartesian product of two k-means codebooks, one for each half of the vector.

    Two thousand centroids define a million cells, so the model stays small for any number of vectors.
    See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
    """

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Cells":
        """Fit k-means on each half of the vectors. ``sample`` must contain unit vectors in random order."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest cells, or of all cells if there are fewer."""
        halves = np.array_split(vectors, 2, axis=1)
        first_ids, first_distances = _nearest_centroids(halves[0], self.first, k)
        second_ids, second_distances = _nearest_centroids(halves[1], self.second, k)
        cell_ids = (
            first_ids[:, :, None] * len(self.second) + second_ids[:, None, :]
        ).reshape(len(vectors), -1)
        distances = (
            first_distances[:, :, None] + second_distances[:, None, :]
        ).reshape(len(vectors), -1)
        return np.take_along_axis(
            cell_ids, distances.argsort(axis=1, kind="stable")[:, :k], axis=1
        )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    inertia = np.inf
    while True:
        assignments, distances = _nearest_centroids(points, centroids, 1)
        if distances.sum() >= inertia * (1 - _CONVERGENCE_TOLERANCE):
            return centroids
        inertia = distances.sum()
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments[:, 0], minlength=len(centroids))
        np.add.at(sums, assignments[:, 0], points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest centroids."""
    indices, distances = [], []
    for batch in np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS)):
        batch_distances = (
            (batch * batch).sum(axis=1, keepdims=True)
            - 2 * batch @ centroids.T
            + (centroids * centroids).sum(axis=1)
        )
        indices.append(
            batch_distances.argpartition(min(k, len(centroids)) - 1, axis=1)[
                :, :k
            ].copy()
        )
        distances.append(
            np.take_along_axis(batch_distances, indices[-1], axis=1).clip(0)
        )
    return np.vstack(indices), np.vstack(distances)
