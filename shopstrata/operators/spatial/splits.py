"""A median-split k-d tree, used both to partition points across tasks and to prune the search within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from shopstrata.functions.arrays import (
    coalesce_arrays,
    group_indices_by_key,
    deterministic_matmul,
)

# Within a task, splits and boxes use only the leading principal axes. Projected distances never exceed true distances.
SPLIT_AXES = 8

# Conservative bound on the relative rounding error of a projection or a squared distance.
ROUNDING_TOLERANCE = 1e-12

MAX_FRONTIER = 1 << 13

RadiusFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Callback that returns the search radius for each (query row, tree node) pair."""


def _compute_principal_axes(centered: np.ndarray, num_axes: int) -> np.ndarray:
    """Return the leading principal axes, scaling down the farthest 10% of points so that outliers cannot dominate."""
    max_abs = np.abs(centered).max(axis=1)
    scaled = (
        centered
        / np.maximum(max_abs, max(np.quantile(max_abs, 0.9), np.finfo(float).tiny))[
            :, None
        ]
    )
    return np.linalg.eigh(scaled.T @ scaled).eigenvectors[:, ::-1][:, :num_axes].copy()


def _find_median_split(coords: np.ndarray) -> tuple[int, float]:
    """Return the axis of greatest spread and the threshold that splits the points most evenly along it."""
    mid = len(coords) // 2
    medians = np.partition(coords, mid, axis=0)[mid]
    axis = int(np.sqrt(np.abs(coords - medians)).sum(axis=0).argmax())
    values, threshold = coords[:, axis], medians[axis]
    ties_go_left = np.count_nonzero(values < threshold) <= np.count_nonzero(
        values > threshold
    )
    return axis, threshold if ties_go_left else np.nextafter(threshold, -np.inf)


@dataclass(frozen=True)
class SplitTree:
    """A complete binary tree of splits. Node ``i`` has children ``2i + 1`` and ``2i + 2``; leaves are indexed from 0."""

    origin: np.ndarray
    basis: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray, depth: int, num_axes: int = SPLIT_AXES) -> Self:
        origin = np.median(vectors, axis=0)
        basis = _compute_principal_axes(vectors - origin, num_axes)
        coords = deterministic_matmul(vectors - origin, basis)
        axes = np.zeros(2**depth - 1, dtype=np.int64)
        thresholds = np.zeros(2**depth - 1)
        node = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(depth):
            for parent, rows in group_indices_by_key(node).items():
                axes[parent], thresholds[parent] = _find_median_split(coords[rows])
            node = (
                2 * node
                + 1
                + (coords[np.arange(len(node)), axes[node]] > thresholds[node])
            )
        return cls(origin, basis, axes, thresholds)

    @property
    def leaves(self) -> int:
        return len(self.cuts) + 1

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length()

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return deterministic_matmul(vectors - self.origin, self.basis)

    def locate(self, coords: np.ndarray) -> np.ndarray:
        """Return the leaf index of each projected point."""
        node = np.zeros(len(coords), dtype=np.int64)
        for _ in range(self.depth):
            node = (
                2 * node
                + 1
                + (coords[np.arange(len(node)), self.axes[node]] > self.cuts[node])
            )
        return node - len(self.cuts)

    def fold(
        self, leaves: np.ndarray, values: np.ndarray, reducer: np.ufunc, identity: float
    ) -> np.ndarray:
        """Aggregate leaf values bottom-up with ``reducer``, returning one result per node."""
        levels = [
            np.full((self.leaves, *values.shape[1:]), identity, dtype=values.dtype)
        ]
        reducer.at(levels[0], leaves, values)
        while len(levels[-1]) > 1:
            levels.append(reducer(levels[-1][0::2], levels[-1][1::2]))
        return np.concatenate(levels[::-1])

    def regions(self) -> "Boxes":
        """Return boxes bounded only by the split thresholds, which are valid for any points assigned to the tree."""
        shape = (2 * self.leaves - 1, self.basis.shape[1])
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        for level in range(self.depth):
            parent = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            for child in (2 * parent + 1, 2 * parent + 2):
                low[child], high[child] = low[parent], high[parent]
            np.minimum.at(high, (2 * parent + 1, self.axes[parent]), self.cuts[parent])
            np.maximum.at(low, (2 * parent + 2, self.axes[parent]), self.cuts[parent])
        return Boxes(self, low, high)

    def enclosing(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "Boxes":
        """Return the minimum bounding boxes of the given extents in the given leaves."""
        return Boxes(
            self,
            self.fold(leaves, low, np.minimum, np.inf),
            self.fold(leaves, high, np.maximum, -np.inf),
        )


@dataclass(frozen=True)
class Boxes:
    """One bounding box per tree node, enclosing the projections of all points in its subtree."""

    tree: SplitTree
    low: np.ndarray
    high: np.ndarray

    def within(
        self, vectors: np.ndarray, radius_fn: RadiusFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query row, leaf) pairs where the leaf may contain a point within the radius, ordered by row.

        A negative radius prunes the node.
        """
        rows, nodes = map(
            np.concatenate, zip(*self._descend(vectors, radius_fn), strict=True)
        )
        return rows, nodes - len(self.tree.cuts)

    def within_in_parts(
        self, vectors: np.ndarray, radius_fn: RadiusFn, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``within``, but yield chunks of about ``chunk_size`` pairs."""
        return (
            (rows, nodes - len(self.tree.cuts))
            for rows, nodes in coalesce_arrays(
                self._descend(vectors, radius_fn), chunk_size
            )
        )

    def _gaps(self, coords: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the distance from each projected point to its node's bounding box, or infinity for an empty box."""
        offset = self.low.take(nodes, axis=0)
        np.maximum(offset, coords, out=offset)
        np.minimum(offset, self.high.take(nodes, axis=0), out=offset)
        offset -= coords
        return np.sqrt(np.einsum("ij,ij->i", offset, offset))

    def _descend(
        self, vectors: np.ndarray, radius_fn: RadiusFn
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        coords = np.ascontiguousarray(self.tree.project(vectors))
        abs_tolerance = ROUNDING_TOLERANCE * np.abs(vectors - self.tree.origin).max(
            axis=1
        )
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64))]
        while stack:
            level, rows, nodes = stack.pop()
            radius = radius_fn(rows, nodes)
            box_distance = self._gaps(coords.take(rows, axis=0), nodes)
            in_range = (radius >= 0) & (
                box_distance <= radius * (1 + ROUNDING_TOLERANCE) + abs_tolerance[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
            if level == self.tree.depth:
                yield rows, nodes
                continue
            rows = rows.repeat(2)
            nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            for start in reversed(range(0, len(rows) + 1, MAX_FRONTIER)):
                stack.append(
                    (
                        level + 1,
                        rows[start : start + MAX_FRONTIER],
                        nodes[start : start + MAX_FRONTIER],
                    )
                )
