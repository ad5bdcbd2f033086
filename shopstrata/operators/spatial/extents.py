"""Bounding volumes for the points in each cell.

In high dimensions a few splits leave a cell unbounded in nearly every direction, so it borders all other cells. Splits
also cross clusters, so a cell holds parts of many and a single bounding volume is mostly empty. Each cell therefore
has a bounding box, which is cheap to test, and small bounding balls that each cover a subset of its points.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from shopstrata.functions.arrays import (
    to_matrix,
    to_ragged,
    group_indices_by_key,
    matrix_column,
    unpack_rows,
)
from shopstrata.operators.spatial.splits import (
    ROUNDING_TOLERANCE,
    Boxes,
    RadiusFn,
    SplitTree,
)
from shopstrata.operators.spatial.tiles import (
    MAX_BUFFERED_PAIRS,
    Tile,
    iter_query_slices,
)

BLOCK_EXTENT_SCHEMA = (
    "block bigint, low array<double>, high array<double>, "
    "centres array<double>, radii array<double>, sizes array<bigint>"
)

# With this many points per ball, testing a block's balls costs a small fraction of searching the block.
POINTS_PER_BALL = 32


def _cluster_farthest_first(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Label each point with its nearest seed, choosing seeds by farthest-first traversal (Gonzalez, 1985).

    Even a single point from a distant cluster gets a seed, whereas k-means would let it inflate another cluster's ball.
    """
    centered = vectors - np.median(vectors, axis=0)
    sq_norms = np.einsum("ij,ij->i", centered, centered)
    min_sq_dists = sq_norms.copy()
    labels = np.zeros(len(vectors), dtype=np.int64)
    for label in range(1, num_clusters):
        seed = min_sq_dists.argmax()
        sq_dists = sq_norms - 2 * (centered @ centered[seed]) + sq_norms[seed]
        is_closer = sq_dists < min_sq_dists
        min_sq_dists[is_closer], labels[is_closer] = sq_dists[is_closer], label
    return labels


def compute_block_extent(tree: SplitTree, points: pa.Table, max_balls: int) -> pa.Table:
    """Return one ``BLOCK_EXTENT_SCHEMA`` row for a block's points, with the ball centres flattened into one array."""
    vectors = unpack_rows(points.sort_by("point")["vector"])
    labels = _cluster_farthest_first(
        vectors, min(len(vectors) // POINTS_PER_BALL, max_balls)
    )
    coords = tree.project(vectors)
    clusters = [vectors[rows] for rows in group_indices_by_key(labels).values()]
    arrays = {
        "low": coords.min(axis=0),
        "high": coords.max(axis=0),
        "centres": np.concatenate([cluster.mean(axis=0) for cluster in clusters]),
        "radii": np.array(
            [
                np.linalg.norm(cluster - cluster.mean(axis=0), axis=1).max()
                for cluster in clusters
            ]
        ),
        "sizes": np.array([len(cluster) for cluster in clusters]),
    }
    return pa.table(
        {
            "block": points["block"][:1],
            **{name: matrix_column(row[None]) for name, row in arrays.items()},
        }
    )


class _BoundingBalls:
    """A cell's bounding balls, precomputed so that one matrix product tests them all against many queries.

    A query of radius r intersects a ball of radius R at distance d if d^2 <= (r + R)^2, linear in the query and r.
    """

    def __init__(self, centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray):
        self._centres = Tile(centres, np.arange(len(centres)))
        self._radii = radii * (1 + ROUNDING_TOLERANCE)
        self._sizes = sizes
        centered = centres - self._centres.origin
        ball_terms = (
            np.einsum("ij,ij->i", centered, centered) * (1 - ROUNDING_TOLERANCE)
            - self._radii**2
        )
        self._factors = np.vstack(
            [-2 * centered.T, ball_terms, -2 * self._radii, np.ones(len(ball_terms))]
        )

    def _excess(self, queries: np.ndarray, search_radii: np.ndarray) -> np.ndarray:
        """Return a lower bound on d^2 - (r + R)^2 per query and ball. May be NaN for an infinite search radius."""
        centered = queries - self._centres.origin
        search_radii = search_radii * (1 + ROUNDING_TOLERANCE)
        with np.errstate(over="ignore", invalid="ignore"):
            query_terms = (
                np.einsum("ij,ij->i", centered, centered) * (1 - ROUNDING_TOLERANCE)
                - search_radii**2
            )
            return (
                np.column_stack(
                    [centered, np.ones(len(query_terms)), search_radii, query_terms]
                )
                @ self._factors
            )

    def touched(self, queries: np.ndarray, search_radii: np.ndarray) -> np.ndarray:
        """Return a mask of the queries whose search radius may intersect any ball."""
        min_excess = self._excess(queries, search_radii).min(axis=1)
        return (min_excess <= 0) | ~np.isfinite(min_excess)

    def narrowed(
        self, queries: np.ndarray, search_radii: np.ndarray, k: int
    ) -> np.ndarray:
        """Cap each search radius at the smallest distance that fully encloses balls holding at least ``k`` points."""
        is_enclosed = ~(self._excess(queries, -search_radii) > 0) & (
            self._radii < search_radii[:, None]
        )
        query_idx, ball_idx = np.divmod(np.flatnonzero(is_enclosed), len(self._radii))
        eligible_idx = np.flatnonzero(
            np.bincount(query_idx, self._sizes[ball_idx], len(search_radii)) >= k
        )
        max_dists = (
            np.sqrt(self._centres.screen(queries[eligible_idx])[0].clip(0))
            + self._radii
        ) * (1 + ROUNDING_TOLERANCE)
        order = max_dists.argsort(axis=1)
        rows = np.arange(len(eligible_idx))
        search_radii = search_radii.copy()
        cutoff_idx = (self._sizes[order].cumsum(axis=1) >= k).argmax(axis=1)
        search_radii[eligible_idx] = np.fmin(
            search_radii[eligible_idx], max_dists[rows, order[rows, cutoff_idx]]
        )
        return search_radii


@dataclass(frozen=True)
class Extents:
    """Each leaf's bounding box in tree coordinates, and each bounding ball's leaf, centre, radius and point count."""

    tree: SplitTree
    low: np.ndarray
    high: np.ndarray
    ball_leaves: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_blocks(
        cls, tree: SplitTree, cells: np.ndarray, block_extents: pa.Table
    ) -> Self:
        """Merge ``BLOCK_EXTENT_SCHEMA`` rows by cell, given each row's cell. A cell with no rows is empty."""
        shape = (tree.leaves, tree.basis.shape[1])
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        np.minimum.at(low, cells, to_matrix(block_extents["low"]))
        np.maximum.at(high, cells, to_matrix(block_extents["high"]))
        radii, ball_counts = to_ragged(block_extents["radii"])
        centres = to_ragged(block_extents["centres"])[0].reshape(len(radii), -1)
        return cls(
            tree,
            low,
            high,
            cells.repeat(ball_counts),
            centres,
            radii,
            to_ragged(block_extents["sizes"])[0],
        )

    def within(
        self, vectors: np.ndarray, radius_fn: RadiusFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf) pairs where the leaf may hold a point within the radius, like ``Boxes.within``."""
        chunks = []
        for rows, leaves in self._boxes.within_in_parts(
            vectors, radius_fn, MAX_BUFFERED_PAIRS
        ):
            is_candidate = self._touched(
                vectors, rows, leaves, radius_fn(rows, leaves + len(self.tree.cuts))
            )
            chunks.append((rows[is_candidate], leaves[is_candidate]))
        return tuple(map(np.concatenate, zip(*chunks, strict=True)))

    def with_nearest(
        self, vectors: np.ndarray, search_radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query index, leaf) pairs for each query's ``k`` nearest points within its search radius.

        A query separated from its cluster by a split starts with a radius that covers most of the space. The nearest
        balls holding ``k`` points tighten that radius without searching any block.
        """
        (rows, leaves), tight_radii = (
            self.within(vectors, lambda rows, _: search_radii[rows]),
            search_radii.copy(),
        )
        for balls, pair_idx in self._visits(leaves):
            query_idx = rows[pair_idx]
            tight_radii[query_idx] = balls.narrowed(
                vectors.take(query_idx, axis=0), tight_radii[query_idx], k
            )
        is_candidate = tight_radii[rows] == search_radii[rows]
        recheck_idx = np.flatnonzero(~is_candidate)
        is_candidate[recheck_idx] = self._touched(
            vectors,
            rows[recheck_idx],
            leaves[recheck_idx],
            tight_radii[rows[recheck_idx]],
        )
        return rows[is_candidate], leaves[is_candidate]

    @cached_property
    def _boxes(self) -> Boxes:
        return self.tree.enclosing(np.arange(self.tree.leaves), self.low, self.high)

    @cached_property
    def _balls(self) -> dict[int, np.ndarray]:
        return group_indices_by_key(self.ball_leaves.astype(np.int64))

    def _visits(
        self, leaves: np.ndarray
    ) -> Iterator[tuple[_BoundingBalls, np.ndarray]]:
        """Yield each leaf's bounding balls with that leaf's indices in ``leaves``, one slice at a time."""
        for leaf, indices in group_indices_by_key(leaves).items():
            if (ball_idx := self._balls.get(leaf)) is not None:
                balls = _BoundingBalls(
                    self.centres[ball_idx], self.radii[ball_idx], self.sizes[ball_idx]
                )
                yield from (
                    (balls, pair_idx) for pair_idx in iter_query_slices(indices)
                )

    def _touched(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        search_radii: np.ndarray,
    ) -> np.ndarray:
        intersects = np.zeros(len(rows), dtype=bool)
        for balls, pair_idx in self._visits(leaves):
            intersects[pair_idx] = balls.touched(
                vectors.take(rows[pair_idx], axis=0), search_radii[pair_idx]
            )
        return intersects
