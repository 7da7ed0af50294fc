"""Balanced k-means clustering and a graph index for approximate nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stallwatch.llm.workers import positions_in_runs, run_offsets

_DEGREE = 24
_ENTRY_POINTS = 32
_MIN_BEAM = 16
_SPLIT_STEPS = 8
_REFINING_STEPS = 5
_REFINING_CHOICES = 8
_MAX_IMBALANCE = 1.2
_MAX_BATCH_ELEMENTS = 1 << 21


def balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit ``n_clusters`` centroids by bisecting into equal-sized clusters, then refining them under a size limit."""
    rng = np.random.default_rng(seed)
    centroids = []
    stack = [(np.arange(len(points)), n_clusters)]
    while stack:
        members, k = stack.pop()
        cluster_points = points[members]
        if k == 1:
            centroids.append(cluster_points.mean(axis=0))
            continue
        split = len(members) * (k // 2) // k
        direction = rng.standard_normal(points.shape[1], points.dtype)
        for _ in range(_SPLIT_STEPS):
            order = np.argsort(cluster_points @ direction, kind="stable")
            direction = cluster_points[order[split:]].mean(axis=0) - cluster_points[
                order[:split]
            ].mean(axis=0)
        stack += [
            (members[order[:split]], k // 2),
            (members[order[split:]], k - k // 2),
        ]

    centroids = np.array(centroids)
    for _ in range(_REFINING_STEPS):
        _refine(centroids, points)
    return centroids


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids and squared distances, nearest first, using brute-force search."""
    results = []
    batch_size = max(_MAX_BATCH_ELEMENTS // len(centroids), 1)
    k = min(k, len(centroids))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        distances = (
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append(
            _sort_by_distance(
                indices, np.take_along_axis(distances, indices, axis=1).clip(0)
            )
        )
    return tuple(map(np.vstack, zip(*results, strict=True)))


@dataclass(frozen=True)
class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours, its reverse neighbours and the next centroid by index.

    Reverse edges lead to outliers, and the ring of sequential edges guarantees that every centroid is reachable.
    """

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        nearest, _ = nearest_centroids(centroids, centroids, _DEGREE)
        adjacency = [
            {(node + 1) % len(centroids): None} for node in range(len(centroids))
        ]
        for column in np.roll(nearest, -1, axis=1).T.tolist():
            for node, neighbour in enumerate(column):
                adjacency[node][neighbour] = adjacency[neighbour][node] = None
        return cls(
            centroids,
            np.array([list(edges)[: nearest.shape[1]] for edges in adjacency]),
        )

    def search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for each point's approximate ``k`` nearest centroids and squared distances, nearest first."""
        batch_size = max(
            _MAX_BATCH_ELEMENTS
            // max(len(self.centroids) // 8, _ENTRY_POINTS * points.shape[1]),
            1,
        )
        results = [
            self._walk(points[i : i + batch_size], max(k, _MIN_BEAM))
            for i in range(0, len(points), batch_size)
        ]
        indices, distances = map(np.vstack, zip(*results, strict=True))
        k = min(k, len(self.centroids))
        return indices[:, :k], distances[:, :k]

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding the nearest unexpanded centroid in each point's beam per step."""
        beam = np.zeros((len(points), beam_width), np.int64)
        distances = np.full(beam.shape, np.inf, points.dtype)
        is_open = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)

        active = np.arange(len(points))
        entry_points = np.unique(
            np.linspace(0, len(self.centroids) - 1, _ENTRY_POINTS).astype(np.int64)
        )
        candidates = np.tile(entry_points, (len(points), 1))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            diffs = self.centroids[candidates] - points[active, None]
            all_dists = np.hstack(
                [
                    distances[active],
                    np.where(is_new, np.einsum("pcd,pcd->pc", diffs, diffs), np.inf),
                ]
            )
            top_indices = np.argsort(all_dists, axis=1, kind="stable")[:, :beam_width]
            distances[active] = np.take_along_axis(all_dists, top_indices, axis=1)
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], candidates]), top_indices, axis=1
            )
            is_open[active] = np.take_along_axis(
                np.hstack([is_open[active], is_new]), top_indices, axis=1
            )

            active = active[is_open[active].any(axis=1)]
            expanded = is_open[active].argmax(axis=1)
            is_open[active, expanded] = False
            candidates = self.neighbours[beam[active, expanded]]
        return beam, distances


def _sort_by_distance(
    indices: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((indices, distances))
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


def _refine(centroids: np.ndarray, points: np.ndarray) -> None:
    """Run one k-means step in place, reassigning a full cluster's farthest points to their next-nearest centroid."""
    candidates, distances = nearest_centroids(points, centroids, _REFINING_CHOICES)
    capacity = np.ceil(_MAX_IMBALANCE * len(points) / len(centroids))
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    unassigned = np.arange(len(points))
    for rank in range(candidates.shape[1]):
        unassigned = unassigned[
            np.lexsort((distances[unassigned, rank], candidates[unassigned, rank]))
        ]
        cluster_ids = candidates[unassigned, rank]
        has_capacity = (
            sizes[cluster_ids] + positions_in_runs(run_offsets(cluster_ids)) < capacity
        )
        np.add.at(sums, cluster_ids[has_capacity], points[unassigned[has_capacity]])
        sizes += np.bincount(cluster_ids[has_capacity], minlength=len(centroids))
        unassigned = unassigned[~has_capacity]
    centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
