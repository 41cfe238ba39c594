"""Balanced clustering and a small in-memory graph for nearest-centroid search inside a task."""

from typing import NamedTuple

import numpy as np

_SPLIT_STEPS = 6
_VECTOR_BATCH_SIZE = 512


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows. Rounding error scales with squared norms."""
    sq_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(sq_norms - 2 * left @ right.T, 0)


def fit_balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using balanced bisecting k-means."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    split_idx = len(points) * (k // 2) // k
    left, right = points[rng.choice(len(points), 2, replace=False), None]
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(points @ (right.mean(axis=0) - left.mean(axis=0)))
        left = points[order[:split_idx]]
        right = points[order[split_idx:]]
    halves = ((left, k // 2), (right, k - k // 2))
    return np.concatenate([fit_balanced_centroids(*half, rng) for half in halves])


class CentroidGraph(NamedTuple):
    """A nearest-neighbour graph of centroids, with a few long-range links for connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 24) -> "CentroidGraph":
        """Link node ``i`` to ``i + 1``, ``i + 4``, ``i + 16``, ..., then its nearest neighbours."""
        count, links = len(centroids), []
        skip_offsets = 4 ** np.arange((count.bit_length() + 1) // 2)
        for rows in np.array_split(np.arange(count), count // _VECTOR_BATCH_SIZE + 1):
            sq_dists = squared_distances(centroids[rows], centroids)
            np.put_along_axis(
                sq_dists, (rows[:, None] + skip_offsets) % count, -1, axis=1
            )
            np.put_along_axis(sq_dists, rows[:, None], np.inf, axis=1)
            links.append(np.argsort(sq_dists, axis=1)[:, :degree].copy())
        return cls(centroids, np.concatenate(links))

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``beam_width`` best centroids and distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        batches = np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)
        ids, sq_dists = map(
            np.concatenate, zip(*(self._walk(batch, beam_width) for batch in batches))
        )
        return ids, np.sqrt(sq_dists)

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search, expanding the beam's nearest open centroid until none remain."""
        entry_points = np.arange(beam_width) * len(self.centroids) // beam_width
        active = np.arange(len(vectors))
        beam = np.tile(entry_points, (len(vectors), 1))
        sq_dists = squared_distances(vectors, self.centroids[entry_points])
        is_open = np.ones(beam.shape, bool)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, entry_points] = True
        while len(active):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = self.links[beam[active, best]]
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            visited[active[:, None], neighbours] = True
            diffs = self.centroids[neighbours[row, column]] - vectors[active[row]]
            new_sq_dists = np.full(neighbours.shape, np.inf)
            new_sq_dists[row, column] = np.einsum("ij,ij->i", diffs, diffs)
            top_k = np.argsort(
                np.hstack([sq_dists[active], new_sq_dists]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, new in (
                (beam, neighbours),
                (sq_dists, new_sq_dists),
                (is_open, new_sq_dists < np.inf),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
            active = active[is_open[active].any(axis=1)]
        return beam, sq_dists
