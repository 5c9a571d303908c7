"""Inverted multi-index (Babenko and Lempitsky, 2012): partitions vectors using two codebooks."""

from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12
DISTANCES_PER_BATCH = 1 << 21


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each centroid, omitting each point's constant squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_into_blocks(points: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        points, 1 + len(points) * num_centroids // DISTANCES_PER_BATCH
    )


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = rng.choice(points, size, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        labels = [
            _distances(block, codebook).argmin(axis=1)
            for block in _split_into_blocks(points, size)
        ]
        labels = np.concatenate(labels)
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=size)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts, sums / counts.clip(min=1), rng.choice(points, size))
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size, one for each half of a vector. A cell is a pair of codes."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit a separate k-means codebook to each half of the ``sample`` vectors."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_fit_codebook(half, num_centroids, rng) for half in halves))

    @property
    def cells(self) -> int:
        """The total number of cells in the index."""
        return len(self.first) ** 2

    @property
    def width(self) -> int:
        """The dimension of the vectors that the index was fitted on."""
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the IDs of the ``num_probes`` cells nearest to each point, nearest first."""
        blocks = _split_into_blocks(points, len(self.first))
        return np.concatenate([self._traverse(block, num_probes) for block in blocks])

    def _traverse(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all points.

        With both lists of codes sorted by distance, the visited cells form a prefix of each row.
        The next nearest cell is always on the frontier, which holds each row's first unvisited cell.
        """
        ranked = []
        for half, codebook in zip(
            np.array_split(points, 2, axis=1), (self.first, self.second)
        ):
            distances = _distances(half, codebook)
            codes = distances.argsort(axis=1, kind="stable")[:, :num_probes]
            ranked += codes, np.take_along_axis(distances, codes, axis=1)
        row_code, row_cost, column_code, column_cost = ranked
        column_cost = np.pad(column_cost, [(0, 0), (0, 1)], constant_values=np.inf)

        point_idx = np.arange(len(points))
        visited_in_row = np.zeros(row_cost.shape, np.intp)
        frontier = row_cost + column_cost[:, :1]
        cells = np.empty((len(points), num_probes), np.int32)
        for probe in range(num_probes):
            row = frontier.argmin(axis=1)
            column = visited_in_row[point_idx, row]
            cells[:, probe] = (
                row_code[point_idx, row] * len(self.second)
                + column_code[point_idx, column]
            )
            visited_in_row[point_idx, row] += 1
            frontier[point_idx, row] = (
                row_cost[point_idx, row] + column_cost[point_idx, column + 1]
            )
        return cells

    def probes_needed(
        self, queries: np.ndarray, neighbours: np.ndarray, target_recall: float
    ) -> int:
        """Return the probe count needed to reach ``target_recall`` on the query-neighbour pairs."""
        target_cells = self.nearest_cells(neighbours, 1)
        num_probes = 1
        while True:
            num_probes = min(4 * num_probes, self.cells)
            recall_at_k = (
                (self.nearest_cells(queries, num_probes) == target_cells)
                .mean(axis=0)
                .cumsum()
            )
            if recall_at_k[-1] >= target_recall or num_probes == self.cells:
                return min(
                    int(np.searchsorted(recall_at_k, target_recall)) + 1, num_probes
                )


def generate_neighbours(
    points: np.ndarray, similarity: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour for each unit vector with exactly the given cosine ``similarity``.

    Each neighbour is offset in a direction along which the input points vary.
    """
    directions = rng.permutation(points) - rng.permutation(points)
    directions += 1e-6 * rng.standard_normal(points.shape)
    directions -= (directions * points).sum(axis=1, keepdims=True) * points
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(min=1e-300)
    return similarity * points + np.sqrt(1 - similarity**2) * directions
