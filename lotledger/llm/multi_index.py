"""The inverted multi-index of Babenko and Lempitsky ("The Inverted Multi-Index", 2012), for unit vectors.

Each vector is split into two subvectors, each with its own codebook. A cell is a pair of codewords, so two codebooks
of size ``k`` give a grid of ``k * k`` cells. The squared distance to a cell is summed over the two subvectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import flatten_lists, ranges, offsets_to_row_indices

_LLOYD_STEPS = 12
# Approximate number of vector-to-codeword distances computed per batch.
_DISTANCE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Fit a codebook of up to ``n_codewords`` entries for each subvector using k-means."""
        rng = np.random.default_rng(0)
        first, second = (
            _k_means(subvectors, n_codewords, rng)
            for subvectors in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells, sorted by distance. The first is its assigned cell."""
        n_batches = (
            1 + len(vectors) * max(map(len, self.codebooks)) // _DISTANCE_BATCH_SIZE
        )
        return np.vstack(
            [
                self._traverse(batch, min(n_probes, self.cells))
                for batch in np.array_split(vectors, n_batches)
            ]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over the batch.

        With both codebooks sorted by distance, the next cell is always the first unvisited one in some row of the
        grid. ``frontier`` tracks that column for each row, replacing the priority queue.
        """
        sorted_indices, distances = [], []
        for subvectors, codebook in zip(
            np.array_split(vectors, 2, axis=1), self.codebooks, strict=True
        ):
            codeword_distances = _squared_distances(subvectors, codebook)
            sorted_indices.append(
                np.argsort(codeword_distances, axis=1, kind="stable")[:, :n_probes]
            )
            distances.append(
                np.take_along_axis(codeword_distances, sorted_indices[-1], axis=1)
            )
        row_distances = distances[0]
        column_distances = np.pad(
            distances[1], ((0, 0), (0, 1)), constant_values=np.inf
        )

        vector_idx = np.arange(len(vectors))
        frontier = np.zeros(row_distances.shape, np.int64)
        frontier_distances = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), n_probes), np.int64)
        for probe in range(n_probes):
            row = frontier_distances.argmin(axis=1)
            column = frontier[vector_idx, row]
            cells[:, probe] = (
                sorted_indices[0][vector_idx, row] * len(self.codebooks[1])
                + sorted_indices[1][vector_idx, column]
            )
            frontier[vector_idx, row] = column + 1
            frontier_distances[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells


def to_unit_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, then truncate or zero-pad them to ``width``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 1)))
    matrix[offsets_to_row_indices(offsets), ranges(0, lengths)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ initialization, which places few centroids in a large cluster of near duplicates."""
    centroids = [points[rng.integers(len(points))]]
    min_sq_distances = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < n_clusters and min_sq_distances.any():
        centroids.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    codebook = np.array(centroids)
    batches = np.array_split(
        points, 1 + len(points) * len(codebook) // _DISTANCE_BATCH_SIZE
    )
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [_squared_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        sizes = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, points)
        codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook


def _squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T
