"""Tests that routing finds every cell within a query's search radius without checking every bounding ball."""

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.functions.arrays import group_indices_by_key, pack_rows
from shopstrata.operators.spatial.extents import Extents, compute_block_extent
from shopstrata.operators.spatial.splits import SplitTree
from shopstrata.operators.spatial.tiles import Tile
from tests import brute_force
from tests.point_sets import clustered_points


def outlined(points):
    tree = SplitTree.grow(points, 3)
    point_cells = tree.locate(tree.project(points))
    indices_by_cell = group_indices_by_key(point_cells)
    blocks = (
        pa.table(
            {"point": idx, "block": point_cells[idx], "vector": pack_rows(points[idx])}
        )
        for idx in indices_by_cell.values()
    )
    extents = pa.concat_tables(
        compute_block_extent(tree, block, 64) for block in blocks
    )
    return point_cells, Extents.of_blocks(
        tree, np.array(list(indices_by_cell)), extents
    )


@pytest.mark.parametrize("scale", [1e-40, 1, 1e100])
@pytest.mark.parametrize("dimensions", [1, 5, 29])
def test_routing_includes_all_cells_containing_nearest_neighbors(scale, dimensions):
    rng = np.random.default_rng(dimensions)
    points = rng.standard_cauchy((3000, dimensions)) * scale
    queries = np.vstack([points[:100], rng.standard_cauchy((200, dimensions)) * scale])
    (point_cells, extents), exact_distances = outlined(
        points
    ), brute_force.distance_matrix(queries, points)
    for k in (1, 20):
        knn_radii = np.sort(exact_distances)[:, k - 1]
        query_idx, point_idx = np.nonzero(exact_distances <= knn_radii[:, None])
        for search_radii in (knn_radii, np.full(300, np.inf)):
            routed_pairs = set(
                zip(*extents.with_nearest(queries, search_radii, k), strict=True)
            )
            assert (
                set(zip(query_idx, point_cells[point_idx], strict=True)) <= routed_pairs
            )


def test_tight_search_radius_skips_most_bounding_ball_checks(monkeypatch):
    points = clustered_points(4000)
    screened_counts = []
    original_screen = Tile.screen
    queries, (_, extents) = points[::20], outlined(points)
    monkeypatch.setattr(
        Tile,
        "screen",
        lambda tile, rows: screened_counts.append(len(rows))
        or original_screen(tile, rows),
    )
    extents.with_nearest(
        queries, np.sort(brute_force.distance_matrix(queries, points))[:, 50], 51
    )
    assert sum(screened_counts) < len(queries) / 10
