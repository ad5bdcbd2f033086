"""Distance computation between the queries and points within a single task.

A fast but approximate matrix multiplication screens each tile of pairs. Distances for the pairs that pass are then
recomputed in a fixed order of operations, so they are exactly symmetric and identical across tasks.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from shopstrata.functions.arrays import group_indices_by_key, run_start_per_element
from shopstrata.operators.spatial.splits import ROUNDING_TOLERANCE, SplitTree

TILE_POINTS = 256
TILE_QUERIES = 512

# With at most this many candidates per query in a tile, computing exact distances is cheaper than ranking.
SMALL_CANDIDATE_COUNT = 16

# Approximate number of intermediate pairs to buffer before processing or pruning them.
MAX_BUFFERED_PAIRS = 1 << 19

# Squared norms between this value and its reciprocal neither overflow nor underflow in float32.
_FLOAT32_SAFE_LIMIT = 1e30


def distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the Euclidean distance for each given pair of rows."""
    sum_of_squares = np.zeros(len(left_rows))
    for left_values, right_values in zip(left.T, right.T, strict=True):
        diff = left_values.take(left_rows) - right_values.take(right_rows)
        sum_of_squares += diff * diff
    return np.sqrt(sum_of_squares)


class Tile:
    """A group of nearby points in a block, with precomputed factors for screening."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.origin = np.partition(vectors[rows], len(rows) // 2, axis=0)[
            len(rows) // 2
        ]
        centered = vectors[rows] - self.origin
        sq_norms = np.einsum("ij,ij->i", centered, centered)
        self.factors = np.vstack(
            [
                -2 * centered.T,
                sq_norms * (1 + ROUNDING_TOLERANCE),
                np.full(len(rows), 1 + ROUNDING_TOLERANCE),
            ]
        )

    def screen(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on the squared distances and a per-query error term for ``screening_lower_bound``."""
        centered = queries - self.origin
        sq_norms = np.einsum("ij,ij->i", centered, centered)
        return (
            np.column_stack([centered, np.ones(len(sq_norms)), sq_norms])
            @ self.factors,
            8 * ROUNDING_TOLERANCE * sq_norms,
        )

    def sift(self, queries: np.ndarray, squared_radius: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that may be within the query radius, using float32 with a conservative error margin."""
        if self._single_factors is None:
            return np.ones((len(queries), len(self.rows)), dtype=bool)
        centered = queries - self.origin
        sq_norms = np.einsum("ij,ij->i", centered, centered)
        queries_f32 = np.ones(
            (len(queries), len(self._single_factors)), dtype=np.float32
        )
        with np.errstate(over="ignore", invalid="ignore"):
            queries_f32[:, :-1] = centered
            threshold = (
                squared_radius * (1 + self._margin)
                - sq_norms * (1 - self._margin)
                + 1 / _FLOAT32_SAFE_LIMIT
            )
            threshold = np.where(
                sq_norms < _FLOAT32_SAFE_LIMIT, threshold, np.inf
            ).astype(np.float32)
            return ~(queries_f32 @ self._single_factors > threshold[:, None])

    @cached_property
    def _margin(self) -> float:
        return 4 * (len(self.origin) + 8) * float(np.finfo(np.float32).eps)

    @cached_property
    def _single_factors(self) -> np.ndarray | None:
        if not self.factors[-2].max() < _FLOAT32_SAFE_LIMIT:
            return None
        return np.vstack(
            [self.factors[:-2], self.factors[-2] * (1 - self._margin)]
        ).astype(np.float32, order="C")


def screening_lower_bound(upper_bounds: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Convert upper bounds from ``Tile.screen`` to the corresponding lower bounds."""
    return (upper_bounds - error) / (1 + 8 * ROUNDING_TOLERANCE)


def screening_upper_bound(
    squared_distance: np.ndarray, error: np.ndarray
) -> np.ndarray:
    """Return the largest upper bound that ``Tile.screen`` can produce for a pair with this squared distance."""
    return squared_distance * (1 + 8 * ROUNDING_TOLERANCE) + error


def iter_query_slices(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield slices of query rows small enough for a tile's distance matrix to fit in the CPU cache."""
    return (
        rows[start : start + TILE_QUERIES]
        for start in range(0, len(rows), TILE_QUERIES)
    )


class TiledBlock:
    """The points of one task, partitioned into tiles with bounding boxes."""

    def __init__(self, vectors: np.ndarray, tile_size: int = TILE_POINTS):
        self.vectors = np.asfortranarray(vectors)
        self.tree = SplitTree.grow(
            vectors, max((len(vectors) // tile_size).bit_length() - 1, 0)
        )
        coords = self.tree.project(vectors)
        self.leaf = self.tree.locate(coords)
        self.boxes = self.tree.enclosing(self.leaf, coords, coords)
        self.tiles = {
            leaf: Tile(vectors, rows)
            for leaf, rows in group_indices_by_key(self.leaf).items()
        }

    def visits(
        self, rows: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[Tile, np.ndarray]]:
        """Group (query row, leaf) pairs by leaf and yield each tile with its query rows."""
        return (
            (self.tiles[leaf], rows[indices])
            for leaf, indices in group_indices_by_key(leaves).items()
            if leaf in self.tiles
        )


class NearestScan:
    """Finds each query's ``k`` nearest points in a block, limited to its search radius.

    Each query scans its home tile first, and its radius shrinks whenever ``k`` closer points are found.
    Queries with a finite initial radius gain little from this, so their first few candidates are buffered unranked.
    With a positive ``slack``, tiles are pruned unless they could contain a point closer by a factor of ``1 + slack``.
    """

    _few_candidates: float = SMALL_CANDIDATE_COUNT

    def __init__(
        self,
        block: TiledBlock,
        queries: np.ndarray,
        radius: np.ndarray,
        k: int,
        slack: float,
    ):
        self._block, self._queries = block, queries
        self._best = np.repeat(
            radius[:, None] ** 2 * (1 + ROUNDING_TOLERANCE), k, axis=1
        )
        self._found = [
            (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        ]
        self._held = 0
        self._room = np.where(np.isfinite(radius), 2 * k, 0)
        home_leaves = block.tree.locate(block.tree.project(queries))
        self._scan(np.arange(len(queries)), home_leaves)
        search_radius = self.radius() / (1 + slack)
        for rows, leaves in block.boxes.within_in_parts(
            queries, lambda rows, _: search_radius[rows], MAX_BUFFERED_PAIRS
        ):
            is_other_leaf = leaves != home_leaves[rows]
            self._scan(rows[is_other_leaf], leaves[is_other_leaf])

    def _set_aside(self, tile: Tile, rows: np.ndarray) -> np.ndarray:
        """Buffer the candidates of queries that have only a few in the tile, and return the rows that need ranking."""
        squared_radius = self._best[rows, -1]
        if np.isinf(squared_radius).all():
            return rows
        candidate_mask = tile.sift(self._queries.take(rows, axis=0), squared_radius)
        if not self._room[rows].any():
            return rows[candidate_mask.any(axis=1)]
        query_idx, point_idx = np.divmod(np.flatnonzero(candidate_mask), len(tile.rows))
        counts = np.bincount(query_idx, minlength=len(rows))
        skip_ranking = counts <= np.minimum(self._room[rows], self._few_candidates)
        self._room[rows] -= counts * skip_ranking
        selected = np.flatnonzero(skip_ranking[query_idx])
        self._keep(
            rows[query_idx[selected]],
            tile.rows[point_idx[selected]],
            np.zeros(len(selected)),
        )
        return rows[~skip_ranking]

    def _scan(self, query_rows: np.ndarray, leaves: np.ndarray) -> None:
        k = self._best.shape[1]
        for tile, tile_query_rows in self._block.visits(query_rows, leaves):
            rows_to_rank = np.concatenate(
                [
                    self._set_aside(tile, rows)
                    for rows in iter_query_slices(tile_query_rows)
                ]
            )
            for rows in iter_query_slices(rows_to_rank):
                upper_bounds, error = tile.screen(self._queries.take(rows, axis=0))
                merged = np.hstack([self._best.take(rows, axis=0), upper_bounds])
                merged.partition(k - 1, axis=1)
                self._best[rows] = merged[:, :k]
                self._keep_screened(tile, rows, upper_bounds, error)

    def _keep_screened(
        self, tile: Tile, rows: np.ndarray, upper_bounds: np.ndarray, error: np.ndarray
    ) -> None:
        selected = np.flatnonzero(
            ~(
                upper_bounds
                > screening_upper_bound(self._best[rows, -1], error)[:, None]
            )
        )
        query_idx, point_idx = np.divmod(selected, len(tile.rows))
        self._keep(
            rows[query_idx],
            tile.rows[point_idx],
            screening_lower_bound(upper_bounds.take(selected), error[query_idx]),
        )

    def _keep(
        self, query_idx: np.ndarray, point_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        self._found.append((query_idx, point_idx, lower_bounds))
        self._held += len(query_idx)
        if self._held > self._best.size + MAX_BUFFERED_PAIRS:
            self._thin()

    def _thin(self) -> None:
        """Prune the candidate buffer. Screening cannot rank near ties, so use exact distances if too many remain."""
        query_idx, point_idx, lower_bounds = self._unbeaten()
        if len(query_idx) > self._best.size + MAX_BUFFERED_PAIRS // 2:
            order = np.lexsort(
                (point_idx, self._distances(query_idx, point_idx), query_idx)
            )
            top_k = order[
                np.arange(len(order)) - run_start_per_element(query_idx[order])
                < self._best.shape[1]
            ]
            query_idx = query_idx[top_k]
            point_idx = point_idx[top_k]
            lower_bounds = lower_bounds[top_k]
        self._found, self._held = [(query_idx, point_idx, lower_bounds)], len(query_idx)

    def _unbeaten(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, point_idx, lower_bounds = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        in_range = ~(lower_bounds > self._best[query_idx, -1])
        return query_idx[in_range], point_idx[in_range], lower_bounds[in_range]

    def _distances(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        return distances(
            np.asfortranarray(self._queries), query_idx, self._block.vectors, point_idx
        )

    def radius(self) -> np.ndarray:
        """Return an upper bound on each query's distance to its ``k``-th nearest point."""
        return np.sqrt(self._best[:, -1])

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query rows, point rows and exact distances. A query may have more than ``k`` candidates."""
        query_idx, point_idx, _ = self._unbeaten()
        return query_idx, point_idx, self._distances(query_idx, point_idx)


class RadiusScan(NearestScan):
    """A scan used only to compute ``radius``, so it does not buffer the candidates it ranks."""

    def _keep_screened(
        self, tile: Tile, rows: np.ndarray, upper_bounds: np.ndarray, error: np.ndarray
    ) -> None:
        pass


class FixedRadiusScan(NearestScan):
    """A scan using radii computed from the same block. They cover little more than ``k`` points, so need no ranking."""

    _few_candidates = np.inf
