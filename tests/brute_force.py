"""Single-machine reference implementations of the spatial and density operators, written for clarity over speed."""

from dataclasses import dataclass, field

import numpy as np

MIN_DISTANCE = 1e-9


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = np.zeros((len(left), len(right)))
    for axis in range(left.shape[1]):
        squared_distances += (left[:, axis, None] - right[None, :, axis]) ** 2
    return np.sqrt(squared_distances)


def nearest_neighbors(
    query_ids, queries, ids, points, k, skip_self=False
) -> list[tuple]:
    """Return ``(query id, rank, neighbor id, distance)`` for the k nearest neighbors. ``ids`` must be ascending."""
    rows = []
    for query_id, distances in zip(
        query_ids, distance_matrix(queries, points), strict=True
    ):
        order = [
            idx
            for idx in np.argsort(distances, kind="stable")[: k + 1]
            if not (skip_self and ids[idx] == query_id)
        ]
        rows += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(order[:k], 1)
        ]
    return rows


def cores(points: np.ndarray, k: int) -> np.ndarray:
    return np.sort(distance_matrix(points, points), axis=1)[:, min(k, len(points) - 1)]


def reachability(points: np.ndarray, k: int) -> np.ndarray:
    core_distances = cores(points, k)
    return np.maximum(
        distance_matrix(points, points),
        np.maximum.outer(core_distances, core_distances),
    )


def prim_traversal(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the order in which Prim's algorithm visits the points and the weight of the edge added at each step.

    At any threshold, the connected components are the contiguous runs of this order with no edge weight above it.
    """
    order, edge_weights = [0], []
    min_weights = weights[0].copy()
    unvisited = np.arange(1, len(weights))
    while len(unvisited):
        idx = min_weights[unvisited].argmin()
        order.append(unvisited[idx])
        edge_weights.append(min_weights[unvisited[idx]])
        unvisited = np.delete(unvisited, idx)
        min_weights = np.minimum(min_weights, weights[order[-1]])
    return np.array(order), np.array(edge_weights)


def adjusted_rand(labels_a, labels_b) -> float:
    """Compute the adjusted Rand index by comparing all pairs of shops."""
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        np.equal.outer(labels, labels)[pairs] for labels in (labels_a, labels_b)
    )
    if np.array_equal(same_in_a, same_in_b):
        return 1.0
    expected = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected
    )


@dataclass(eq=False)
class Cluster:
    members: np.ndarray
    birth: float
    parent: "Cluster | None"
    depth: int
    end: float = 0.0
    stability: float = 0.0
    selected: bool = False
    label: int = -1
    children: list["Cluster"] = field(default_factory=list)

    def lineage(self):
        cluster = self
        while cluster:
            yield cluster
            cluster = cluster.parent


class Hdbscan:
    """Top-down HDBSCAN on points that are sorted by id."""

    def __init__(
        self, points: np.ndarray, min_cluster_size: int, min_samples: int | None = None
    ):
        self.points = points
        self.k = min_samples or min_cluster_size
        self.clusters: list[Cluster] = []
        self.deepest = np.full(len(points), None)
        self.labels = np.full(len(points), -1)
        if len(points) >= min_cluster_size:
            self._split(min_cluster_size)
            self._select()

    def _split(self, min_size: int) -> None:
        order, edge_weights = prim_traversal(
            np.maximum(reachability(self.points, self.k), MIN_DISTANCE)
        )
        pending = [(0, len(order), 0.0, None)]
        while pending:
            start, stop, birth, parent = pending.pop()
            cluster = Cluster(
                order[start:stop], birth, parent, parent.depth + 1 if parent else 0
            )
            self.clusters.append(cluster)
            self.deepest[cluster.members] = cluster
            if parent:
                parent.children.append(cluster)
            while True:
                max_weight = edge_weights[start : stop - 1].max()
                cuts = [
                    start,
                    *(
                        start
                        + 1
                        + np.flatnonzero(edge_weights[start : stop - 1] == max_weight)
                    ),
                    stop,
                ]
                large_spans = [
                    (low, high)
                    for low, high in zip(cuts, cuts[1:], strict=False)
                    if high - low >= min_size
                ]
                num_retained = (
                    large_spans[0][1] - large_spans[0][0]
                    if len(large_spans) == 1
                    else 0
                )
                cluster.stability += (stop - start - num_retained) * (
                    1 / max_weight - birth
                )
                if len(large_spans) != 1:
                    cluster.end = 1 / max_weight
                    pending += [
                        (low, high, cluster.end, cluster) for low, high in large_spans
                    ]
                    break
                start, stop = large_spans[0]
        self.clusters.sort(key=lambda cluster: (cluster.depth, cluster.members.min()))

    def _select(self) -> None:
        best_stability = {}
        for cluster in reversed(self.clusters[1:]):
            child_total = sum(best_stability[child] for child in cluster.children)
            cluster.selected, best_stability[cluster] = (
                cluster.stability >= child_total,
                max(cluster.stability, child_total),
            )
        for cluster in self.clusters[1:]:
            cluster.selected &= not any(
                ancestor.selected for ancestor in cluster.parent.lineage()
            )
        selected = sorted(
            (cluster for cluster in self.clusters if cluster.selected),
            key=lambda c: c.members.min(),
        )
        for label, cluster in enumerate(selected):
            cluster.label = self.labels[cluster.members] = label

    def tree_rows(self) -> list[tuple]:
        cluster_ids = {cluster: idx for idx, cluster in enumerate(self.clusters)}
        return [
            (
                cluster_ids[c],
                cluster_ids.get(c.parent),
                len(c.members),
                c.birth,
                c.end,
                c.stability,
                bool(c.selected),
            )
            for c in self.clusters
        ]

    def assign(self, queries: np.ndarray) -> list[tuple[int, float]]:
        if self.labels.max(initial=-1) < 0:
            return [(-1, 0.0)] * len(queries)
        training_core = cores(self.points, self.k - 1)
        results = []
        for distances in distance_matrix(queries, self.points):
            neighbors = np.argsort(distances, kind="stable")[: 2 * self.k]
            query_core = distances[neighbors[min(self.k, len(neighbors) - 1)]]
            reach = np.maximum(
                np.maximum(distances[neighbors], training_core[neighbors]),
                max(query_core, MIN_DISTANCE),
            )
            level = 1 / reach.min()
            candidates = (
                c
                for c in self.deepest[neighbors[reach.argmin()]].lineage()
                if c.birth < level and c.selected
            )
            results.append(
                next(
                    ((c.label, min(level / c.end, 1.0)) for c in candidates), (-1, 0.0)
                )
            )
        return results
