"""Compute core distances and the first contraction of the spanning tree from a single nearest-neighbour search.

A point's core distance is a lower bound on its edge weights, and an edge to a denser neighbour attains that bound.
Such edges therefore belong to a minimum spanning tree. Following them within a task leads to a density peak, and the
points that share a peak form a *basin*. Typically about a hundred points contract to one vertex of the remaining graph.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shopstrata.functions.arrays import (
    to_numpy_array,
    find_roots,
    argmin_per_group,
    unpack_rows,
)
from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS, BlockedPoints, Budget
from shopstrata.operators.spatial.index import ShopIndex
from shopstrata.operators.spatial.neighbors import KnnJoin, Neighbors
from shopstrata.operators.spatial.tiles import Tile, distances, iter_query_slices
from shopstrata.runtime import checkpoint, materialize_with_metrics
from shopstrata.schema import Schema, to_ddl

PEAKS_PER_TILE = 32

_BASIN_COLUMNS: Schema = {
    "core": "double",
    "scoring_core": "double",
    "uphill": "bigint",
    "basin": "bigint",
    "basin_points": "bigint",
    "contact": "bigint",
    "contact_reach": "double",
}


def _extract_core_distances(_: pa.Table, neighbors: Neighbors) -> dict[str, np.ndarray]:
    """Return the distance to the last of ``min_samples + 1`` neighbours; the first is one of the point's own shops."""
    return {"core": neighbors["distance"][:, -1].copy()}


def compute_core_distances(
    vectors: DataFrame, min_samples: int, limits: Budget = DEFAULT_LIMITS
) -> DataFrame:
    """Return each shop's distance to its ``min_samples``-th nearest other shop.

    If there are too few shops, the farthest is used. The distance is null if there is only one shop.
    """
    index = ShopIndex.build(vectors, min_samples + 1, limits)
    points = checkpoint(
        KnnJoin(index.points, min_samples + 1).of_points(
            index.point_count, _extract_core_distances, "core double"
        )
    )
    core_distances = points.withColumn(
        "core_distance", when(lit(index.shop_count > 1), col("core"))
    )
    return index.with_ids(index.per_shop(core_distances, "core_distance"))


def _find_nearest_denser_points(
    vectors: np.ndarray, density_rank: np.ndarray, peaks: np.ndarray
) -> np.ndarray:
    """Find each peak's nearest denser (lower-rank) point. These links connect all of a task's basins, even across gaps."""
    tile = Tile(vectors, np.arange(len(vectors)))
    nearest = np.zeros(len(peaks), dtype=np.int64)
    for start in range(0, len(peaks), PEAKS_PER_TILE):
        rows = peaks[start : start + PEAKS_PER_TILE]
        squared_distances = np.where(
            density_rank < density_rank[rows, None],
            tile.screen(vectors[rows])[0],
            np.inf,
        )
        nearest[start : start + PEAKS_PER_TILE] = squared_distances.argmin(axis=1)
    return nearest


def _assign_basins(
    points: pa.Table, neighbors: Neighbors
) -> dict[str, pa.Array | np.ndarray]:
    """Assign each point to the basin of its density peak, and record candidate edges between basins.

    Selected points get a ``contact`` outside their basin, with the reachability distance in ``contact_reach``.
    """
    ids = to_numpy_array(points["point"])
    neighbor_keys = neighbors["key"]
    distance = neighbors["distance"]
    rows = np.arange(len(ids))
    core = distance[:, -1].copy()
    by_density = np.argsort(core, kind="stable")
    density_rank = np.argsort(by_density)

    def map_batches(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return np.concatenate([func(batch) for batch in iter_query_slices(rows)])

    def find_neighbor_rows(batch: np.ndarray) -> np.ndarray:
        keys = neighbor_keys[batch]
        indices = np.searchsorted(ids, keys).clip(max=len(ids) - 1)
        return np.where(ids[indices] == keys, indices, -1).astype(np.int32)

    # Neighbours missing from `points` get row index -1, which selects the appended sentinel value.
    neighbor_rows = map_batches(find_neighbor_rows)
    rank_lookup = np.append(density_rank, len(ids))
    parents = by_density[
        np.minimum(
            map_batches(lambda batch: rank_lookup[neighbor_rows[batch]].min(axis=1)),
            density_rank,
        )
    ]
    peak = find_roots(parents)
    peak_lookup = np.append(peak, -1)

    # Only the first key at each distance is guaranteed to be a point id. The farthest lies deepest in another basin.
    is_external = map_batches(
        lambda batch: (peak_lookup[neighbor_rows[batch]] != peak[batch, None])
        & (np.diff(distance[batch], prepend=-1.0) > 0)
    )
    farthest = rows, -1 - is_external[:, ::-1].argmax(axis=1)
    contact, contact_row, has_contact = (
        values[farthest] for values in (neighbor_keys, neighbor_rows, is_external)
    )
    is_local = contact_row >= 0
    reachability = np.where(is_local, np.maximum(core, core[contact_row]), core)
    candidates = np.flatnonzero(has_contact)
    destination = np.where(is_local, ids[peak[contact_row]], contact)
    selected = candidates[
        argmin_per_group(
            reachability[candidates], destination[candidates], peak[candidates]
        )
    ]

    vectors = unpack_rows(points["vector"])
    lower_peaks = np.flatnonzero((peak == rows) & (density_rank > 0))
    denser_rows = _find_nearest_denser_points(vectors, density_rank, lower_peaks)
    contact[lower_peaks] = ids[denser_rows]
    reachability[lower_peaks] = np.maximum(
        core[lower_peaks], distances(vectors, lower_peaks, vectors, denser_rows)
    )
    return {
        "core": core,
        "scoring_core": distance[:, max(distance.shape[1] - 2, 0)].copy(),
        "uphill": ids[parents],
        "basin": ids[peak],
        "basin_points": np.bincount(peak, minlength=len(ids)),
        "contact": pa.array(
            contact, mask=~np.isin(rows, np.concatenate([selected, lower_peaks]))
        ),
        "contact_reach": reachability,
    }


@dataclass(frozen=True)
class Basins:
    """Indexed points with their ``core`` distance, parent point (``uphill``) and ``basin`` (the id of their peak).

    ``scoring_core`` is the distance to the neighbour one rank closer, which becomes the core distance when a new shop
    enters the point's neighbourhood.
    If the basins were found with ``slack``, the spanning tree searches are also approximate and skip unlikely regions.
    """

    points: BlockedPoints
    point_count: int
    count: int
    slack: float

    def vertices(self) -> DataFrame:
        return self.points.table.filter("point = basin").selectExpr(
            "basin AS vertex", "basin_points AS mass"
        )

    def known_edges(self) -> DataFrame:
        """Return the edges between basins found during the neighbour search: ``left, right, src, dst, weight``."""
        sources = self.points.table.selectExpr(
            "basin AS left", "point AS src", "contact AS dst", "contact_reach"
        )
        targets = self.points.table.selectExpr("point AS dst", "basin AS right", "core")
        weight = "greatest(contact_reach, core) AS weight"
        return sources.join(targets, "dst").selectExpr(
            "left", "right", "src", "dst", weight
        )


def find_basins(
    index: ShopIndex, ranks: Collection[int], slack: float = 0.0
) -> dict[int, Basins]:
    """Return the basins for each core neighbour rank in ``ranks``, reusing a single search at the largest rank."""
    ranks = sorted(set(ranks))

    def assign_basins_per_rank(
        points: pa.Table, neighbors: Neighbors
    ) -> dict[str, pa.Array | np.ndarray]:
        columns_by_rank = {
            rank: _assign_basins(points, neighbors[:, : rank + 1]) for rank in ranks
        }
        return {
            f"{name}_{rank}": columns_by_rank[rank][name]
            for rank in ranks
            for name in _BASIN_COLUMNS
        }

    schema = to_ddl(
        {
            f"{name}_{rank}": dtype
            for rank in ranks
            for name, dtype in _BASIN_COLUMNS.items()
        }
    )
    assigned = KnnJoin(index.points, ranks[-1] + 1, slack).of_points(
        index.point_count, assign_basins_per_rank, schema
    )
    peak_count_exprs = {
        f"peaks_{rank}": f"count_if(point = basin_{rank})" for rank in ranks
    }
    table, metrics = materialize_with_metrics(assigned, **peak_count_exprs)

    def build_basins(rank: int) -> Basins:
        rank_table = table.selectExpr(
            *index.points.table.columns,
            *(f"{name}_{rank} AS {name}" for name in _BASIN_COLUMNS),
        )
        return Basins(
            replace(index.points, table=rank_table),
            index.point_count,
            metrics[f"peaks_{rank}"],
            slack,
        )

    return {rank: build_basins(rank) for rank in ranks}
