"""Minimum spanning tree under mutual reachability: the maximum of two shops' distance and their core distances.

An initial spanning forest over the basins is built from the edges found by the neighbour search. It can miss lighter
edges, especially across gaps. A missed edge matters only if it is lighter than the heaviest edge on the forest path
between its endpoints, and the contraction paths provide that weight for any pair of points. One more spatial join
finds all such edges, and rebuilding the forest with them gives an exact tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shopstrata.functions.arrays import (
    to_matrix,
    to_numpy_array,
    coalesce_arrays,
    group_indices_by_key,
    rebatch,
    argmin_per_group,
    pack_rows,
    ragged_column,
    unpack_rows,
    with_columns,
)
from shopstrata.operators.density.basins import Basins, find_basins
from shopstrata.operators.density.forest import (
    EDGE_SCHEMA,
    Forest,
    build_spanning_forest,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ordering import with_position
from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS, Budget, Grid
from shopstrata.operators.spatial.extents import Extents
from shopstrata.operators.spatial.index import ShopIndex
from shopstrata.operators.spatial.splits import Boxes, RadiusFn
from shopstrata.operators.spatial.tiles import (
    MAX_BUFFERED_PAIRS,
    Tile,
    TiledBlock,
    distances,
    iter_query_slices,
    screening_upper_bound,
)
from shopstrata.runtime import settled

# At or above either threshold, a pilot search runs on one in SCOUT_RATIO points so that the full search starts from
# nearly final bounds.
SCOUTING_BLOCKS = 128
PILOT_SEARCH_POINTS = 1 << 20
SCOUT_RATIO = 128

# Query points per full task that are sampled and routed up front, estimating block load to within a few percent.
QUERY_SAMPLE_SIZE = 1 << 11

QUERY_BATCH_SIZE = 1 << 14
PAIR_BATCH_SIZE = 1 << 16

_KEY_RANGE = np.iinfo(np.int64)
_PROBE_SCHEMA = "point bigint, vector binary, core double, basin bigint, groups binary, limits binary, blocks array<bigint>"


@dataclass(frozen=True)
class _QueryPoints:
    """Query points for the lighter-edge search.

    ``limits[:, n]`` is the exclusive upper bound on the weight of an edge to a point whose groups differ at ``n`` steps.
    """

    vectors: np.ndarray
    core: np.ndarray
    groups: np.ndarray
    limits: np.ndarray
    search_slack: float

    @classmethod
    def of(cls, probes: pa.Table, search_slack: float) -> Self:
        groups = unpack_rows(probes["groups"], np.int64)
        limits = unpack_rows(probes["limits"])
        return cls(
            unpack_rows(probes["vector"]),
            to_numpy_array(probes["core"]),
            groups,
            limits,
            search_slack,
        )


@dataclass(frozen=True)
class _NodeStats:
    """Statistics per split tree node: bounding box, minimum core distance, and range of group ids at each step."""

    boxes: Boxes | Extents
    core: np.ndarray
    least_group: np.ndarray
    greatest_group: np.ndarray

    @classmethod
    def of(
        cls,
        boxes: Boxes | Extents,
        leaves: np.ndarray,
        core: np.ndarray,
        least: np.ndarray,
        greatest: np.ndarray,
    ) -> Self:
        fold = boxes.tree.fold
        return cls(
            boxes,
            fold(leaves, core, np.minimum, np.inf),
            fold(leaves, least, np.minimum, _KEY_RANGE.max),
            fold(leaves, greatest, np.maximum, _KEY_RANGE.min),
        )

    def reach(self, queries: _QueryPoints) -> RadiusFn:
        """Return a function that gives the lighter-edge search radius for each (query point, node) pair."""

        def compute_radius(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            query_groups = queries.groups.take(rows, axis=0)
            min_groups = self.least_group.take(nodes, axis=0)
            max_groups = self.greatest_group.take(nodes, axis=0)
            limit = queries.limits[
                rows,
                ((min_groups != query_groups) | (max_groups != query_groups)).sum(
                    axis=1
                ),
            ]
            can_improve = np.maximum(queries.core[rows], self.core[nodes]) < limit
            return np.where(can_improve, limit / (1 + queries.search_slack), -1.0)

        return compute_radius


def _build_cell_stats(grid: Grid, peaks: DataFrame, step_count: int) -> _NodeStats:
    """Compute grid cell statistics from the basins' density peaks. Only one row per block is collected."""

    def aggregate_groups(agg_name: str) -> Column:
        return expr(
            f"array({', '.join(f'{agg_name}(groups[{step}])' for step in range(step_count))}) AS {agg_name}"
        )

    block_stats = (
        peaks.groupBy("block")
        .agg(
            F.min("core").alias("core"),
            aggregate_groups("min"),
            aggregate_groups("max"),
        )
        .toArrow()
    )
    cells = grid.cell_of(to_numpy_array(block_stats["block"]))
    core = to_numpy_array(block_stats["core"])
    return _NodeStats.of(
        grid.regions,
        cells,
        core,
        to_matrix(block_stats["min"]),
        to_matrix(block_stats["max"]),
    )


def _find_candidate_pairs(
    queries: _QueryPoints,
    rows: np.ndarray,
    limit: np.ndarray,
    basin_tile: Tile,
    core: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query rows, target rows and limits of pairs that may be a query's lightest edge into ``basin_tile``."""
    upper_bounds, error = basin_tile.screen(queries.vectors.take(rows, axis=0))
    in_range = np.flatnonzero(
        ~(upper_bounds.min(axis=1) > screening_upper_bound(limit**2, error))
    )
    squared_weight = np.maximum(
        upper_bounds.take(in_range, axis=0), core[basin_tile.rows] ** 2
    )
    threshold = np.fmin(squared_weight.min(axis=1), limit[in_range] ** 2)
    query_indices, target_indices = np.divmod(
        np.flatnonzero(
            ~(
                squared_weight
                > screening_upper_bound(threshold, error[in_range])[:, None]
            )
        ),
        len(basin_tile.rows),
    )
    return (
        rows[in_range[query_indices]],
        basin_tile.rows[target_indices],
        limit[in_range[query_indices]],
    )


class _TargetPoints:
    """The points of one block, indexed once and reused for all queries routed to that block."""

    def __init__(self, points: pa.Table):
        self.vectors = unpack_rows(points["vector"])
        self.groups = to_matrix(points["groups"])
        self.point, self.core, self.basin = (
            to_numpy_array(points[name]) for name in ("point", "core", "basin")
        )
        self.block = TiledBlock(self.vectors)
        self.directory = _NodeStats.of(
            self.block.boxes, self.block.leaf, self.core, self.groups, self.groups
        )

    def _visits(self, queries: _QueryPoints) -> Iterator[tuple[Tile, np.ndarray]]:
        for pairs in self.block.boxes.within_in_parts(
            queries.vectors, self.directory.reach(queries), MAX_BUFFERED_PAIRS
        ):
            yield from self.block.visits(*pairs)

    def _candidate_pairs(
        self, queries: _QueryPoints
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split each tile by basin and apply ``_find_candidate_pairs`` wherever a query could find a lighter edge."""
        for tile, query_rows in self._visits(queries):
            query_groups = queries.groups[query_rows]
            query_core = queries.core[query_rows]
            for basin_rows in (
                tile.rows[indices]
                for indices in group_indices_by_key(self.basin[tile.rows]).values()
            ):
                limit = queries.limits[
                    query_rows, (query_groups != self.groups[basin_rows[0]]).sum(axis=1)
                ]
                candidates = np.flatnonzero(
                    np.maximum(query_core, self.core[basin_rows].min()) < limit
                )
                if len(candidates):
                    basin_tile = Tile(
                        self.vectors,
                        basin_rows[self.core[basin_rows] < limit[candidates].max()],
                    )
                    for chunk in iter_query_slices(candidates):
                        yield _find_candidate_pairs(
                            queries,
                            query_rows[chunk],
                            limit[chunk],
                            basin_tile,
                            self.core,
                        )

    def lighter_edges(
        self, probes: pa.Table, search_slack: float
    ) -> Iterator[pa.Table]:
        """Yield edges from ``probes`` to this block that improve the forest, including the lightest per basin pair.

        With a poor initial forest, every query has candidates in every basin of every tile, so edge weights are
        computed in batches of bounded size.
        """
        queries = _QueryPoints.of(probes, search_slack)
        for pairs in coalesce_arrays(self._candidate_pairs(queries), PAIR_BATCH_SIZE):
            yield self._lightest(probes, queries, *pairs)

    def _lightest(
        self,
        probes: pa.Table,
        queries: _QueryPoints,
        query_rows: np.ndarray,
        point: np.ndarray,
        limit: np.ndarray,
    ) -> pa.Table:
        distance = distances(queries.vectors, query_rows, self.block.vectors, point)
        weight = np.maximum.reduce(
            [distance, queries.core[query_rows], self.core[point]]
        )
        best_indices = argmin_per_group(
            weight, to_numpy_array(probes["basin"])[query_rows], self.basin[point]
        )
        best_indices = best_indices[weight[best_indices] < limit[best_indices]]
        return pa.table(
            {
                "left": probes["basin"].take(query_rows[best_indices]),
                "right": self.basin[point[best_indices]],
                "src": probes["point"].take(query_rows[best_indices]),
                "dst": self.point[point[best_indices]],
                "weight": weight[best_indices],
            }
        )


def _find_lighter_edges_in_block(
    points: pa.Table, probes: Iterator[pa.RecordBatch], search_slack: float
) -> Iterator[pa.Table]:
    if points.num_rows:
        targets = _TargetPoints(points)
        for batch in rebatch(probes, QUERY_BATCH_SIZE):
            yield from targets.lighter_edges(batch, search_slack)


def _find_lighter_edges(
    basins: Basins, forest: Forest, slack: float, query_filter: str
) -> DataFrame:
    """Find edges that improve ``forest``, searching from the points that match the SQL predicate ``query_filter``."""
    paths = forest.paths.withColumnRenamed("vertex", "basin")
    grid = basins.points.grid
    search_slack = basins.slack
    points_with_paths = lookup_join(
        basins.points.table, paths, ["basin"], size=forest.paths_size
    )
    cell_stats = _build_cell_stats(
        grid, points_with_paths.filter("point = basin"), forest.steps
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_weights = np.maximum.accumulate(to_matrix(batch["hooks"]), axis=1) / (
                1 + slack
            )
            probes = with_columns(
                batch.drop_columns("hooks"),
                groups=pack_rows(to_matrix(batch["groups"])),
                limits=pack_rows(np.pad(max_weights, [(0, 0), (1, 0)])),
            )
            queries = _QueryPoints.of(probes, search_slack)
            rows, blocks = grid.blocks_of(
                *cell_stats.boxes.within(queries.vectors, cell_stats.reach(queries))
            )
            routed_rows, block_counts = np.unique(rows, return_counts=True)
            yield from with_columns(
                probes.take(routed_rows), blocks=ragged_column(blocks, block_counts)
            ).to_batches()

    # The last hook is never used within a single tree, and no edge weighs less than its endpoint's core distance.
    can_improve = f"core * {1 + slack}D < array_max(slice(hooks, 1, {forest.steps - (forest.trees == 1)}))"
    query_df = (
        points_with_paths.filter(can_improve)
        .filter(query_filter)
        .select("point", "vector", "core", "basin", "groups", "hooks")
    )
    targets = replace(basins.points, table=points_with_paths).select(
        "core", "basin", "groups"
    )
    kernel = partial(_find_lighter_edges_in_block, search_slack=search_slack)

    def build_probes(condition: str) -> DataFrame:
        return query_df.filter(condition).mapInArrow(route_queries, _PROBE_SCHEMA)

    def search_edges(wave_filter: str) -> DataFrame:
        sample_ratio = math.ceil(targets.budget.task_probes / QUERY_SAMPLE_SIZE)
        wave_sample = build_probes(
            f"{wave_filter} AND pmod(xxhash64(point), {sample_ratio}) = 0"
        )
        block_join = targets.meet(
            build_probes(wave_filter), basins.point_count, wave_sample, sample_ratio
        )
        return block_join.run(kernel, StructType.fromDDL(EDGE_SCHEMA), "point")

    sampled_probes = build_probes(f"pmod(xxhash64(point), {SCOUT_RATIO}) = 0")
    return settled(
        targets.in_waves(
            search_edges, "hash(basin)", basins.point_count, sampled_probes, SCOUT_RATIO
        )
    )


def build_basin_spanning_tree(basins: Basins, slack: float = 0.0) -> Forest:
    """Build a spanning tree of the basins whose i-th lightest edge is within ``1 + slack`` times that of an exact MST.

    A better forest makes each search cheaper, so it is refined in stages: first from the roots if it is disconnected,
    then from a pilot sample if the input is large, and finally from all points.
    """

    def build_forest(edges: DataFrame) -> Forest:
        return build_spanning_forest(
            basins.vertices(), basins.count, edges, basins.points.budget.graph_rows
        )

    def refine_forest(current_forest: Forest, query_filter: str) -> Forest:
        return build_forest(
            current_forest.edges.unionByName(
                _find_lighter_edges(basins, current_forest, slack, query_filter)
            )
        )

    forest = build_forest(basins.known_edges())
    if basins.count <= 1:
        return forest
    if forest.trees > 1:
        forest = refine_forest(forest, "point = element_at(groups, -1)")
    if (
        basins.points.grid.blocks >= SCOUTING_BLOCKS
        or basins.point_count >= PILOT_SEARCH_POINTS
    ):
        forest = refine_forest(forest, f"pmod(hash(point), {SCOUT_RATIO}) = 0")
    return refine_forest(forest, "true")


def build_reachability_tree(
    vectors: DataFrame,
    min_samples: int,
    slack: float = 0.0,
    budget: Budget = DEFAULT_LIMITS,
) -> DataFrame:
    """Return a spanning tree over all shops as ``edge_no, src_id, dst_id, weight``.

    Its total weight is at most ``1 + slack`` times the minimum. Its edges connect shops to the first shop at the same
    point, points to their basin, and basins to each other.
    """
    index = ShopIndex.build(vectors, min_samples + 1, budget)
    basins = find_basins(index, [min_samples])[min_samples]
    points = basins.points.table
    edges = (
        index.per_shop(points, "point", "core")
        .union(points.select("point", "uphill", "core"))
        .union(
            build_basin_spanning_tree(basins, slack).edges.select(
                "src", "dst", "weight"
            )
        )
        .toDF("one", "other", "weight")
        .filter("one != other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst", "weight")
    )
    numbered_edges = with_position(edges, ["weight", "src", "dst"], "edge_no").select(
        "edge_no", *edges.columns
    )
    return index.with_ids(
        index.with_ids(numbered_edges, "src", "src_id"), "dst", "dst_id"
    )
