"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return (
        2 * (np.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


@dataclass(frozen=True)
class IsolationTree:
    """A complete binary tree in heap layout, rooted at index 1. Branches that terminate early route all points left."""

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        max_depth = max(1, len(points) - 1).bit_length()
        num_leaves = 1 << max_depth
        tree = cls(
            np.zeros(num_leaves, np.intp),
            np.full(num_leaves, np.inf),
            np.zeros(num_leaves),
        )
        stack = [(1, 0, points)]
        while stack:
            node, depth, subset = stack.pop()
            splittable_features = np.flatnonzero((subset != subset[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                tree.path_length[(node << (max_depth - depth)) - num_leaves] = (
                    depth + average_path_length(len(subset))
                )
                continue
            tree.feature[node] = rng.choice(splittable_features)
            values = subset[:, tree.feature[node]]
            tree.cut[node] = rng.uniform(values.min(), values.max())
            right_mask = values > tree.cut[node]
            stack += [
                (2 * node, depth + 1, subset[~right_mask]),
                (2 * node + 1, depth + 1, subset[right_mask]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        num_leaves = len(self.path_length)
        row_indices = np.arange(len(points))
        node = np.ones(len(points), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (points[row_indices, self.feature[node]] > self.cut[node])
        return self.path_length[node - num_leaves]


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    tree_size: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, num_trees: int, tree_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of ``tree_size`` rows, or on all rows if there are fewer."""
        rng = np.random.default_rng(seed)
        subsample_size = min(tree_size, len(sample))
        subsamples = (
            sample[rng.choice(len(sample), subsample_size, replace=False)]
            for _ in range(num_trees)
        )
        return cls(
            tuple(IsolationTree.grow(points, rng) for points in subsamples),
            subsample_size,
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, near 1 for easily isolated points. All are 0.5 if fitted on fewer than two points."""
        if self.tree_size < 2:
            return np.full(len(points), 0.5)
        mean_path_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.tree_size))
