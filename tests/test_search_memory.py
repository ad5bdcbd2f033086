"""Per-task search memory does not scale with the number of queries times the number of points."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shopstrata.functions.arrays import matrix_column, pack_rows, unpack_rows
from shopstrata.operators.density.reachability import _find_lighter_edges_in_block
from shopstrata.operators.spatial.tiles import NearestScan, TiledBlock
from tests import brute_force


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def assert_nearest_found(pairs, queries, points, k):
    query_indices, point_indices, distances = pairs
    sample_rows = np.arange(0, len(queries), len(queries) // 20)
    for row, exact_distances in zip(
        sample_rows,
        brute_force.distance_matrix(queries[sample_rows], points),
        strict=True,
    ):
        mask = query_indices == row
        neighbors = point_indices[mask][
            np.lexsort((point_indices[mask], distances[mask]))
        ]
        assert (
            neighbors[:k].tolist()
            == np.argsort(exact_distances, kind="stable")[:k].tolist()
        )


def basin(basin_id, size, core_distance, encode_groups):
    vectors = np.random.default_rng(basin_id).uniform(size=(size, 29))
    columns = {
        "point": basin_id + np.arange(size),
        "vector": pack_rows(vectors),
        "core": np.full(size, core_distance),
    }
    return columns | {
        "basin": np.full(size, basin_id),
        "groups": encode_groups(np.full((size, 1), basin_id)),
    }


def test_scan_memory_is_bounded_for_near_duplicate_points():
    rng = np.random.default_rng(0)
    points = 1 + rng.normal(0, 1e-14, (8000, 5))
    queries = rng.normal(size=(500, 5))
    block = TiledBlock(points)
    pairs, peak_mb = measure_peak_memory_mb(
        lambda: NearestScan(block, queries, np.full(500, np.inf), 100, 0).pairs()
    )
    assert peak_mb < 80
    assert_nearest_found(pairs, queries, points, 100)


def test_edge_search_memory_is_bounded_for_many_basins():
    points = pa.concat_tables(
        pa.table(basin(basin_id, 2, 0.1, matrix_column))
        for basin_id in range(0, 1600, 2)
    )
    probes = pa.table(
        basin(4000, 3000, 3.5, pack_rows)
        | {"limits": pack_rows(np.tile([0.0, 4.0], (3000, 1)))}
    )
    edges, peak_mb = measure_peak_memory_mb(
        lambda: list(
            _find_lighter_edges_in_block(points, iter(probes.to_batches()), 0.0)
        )
    )
    assert peak_mb < 80
    actual_edges = {
        (edge["left"], edge["right"], edge["weight"])
        for edge in pa.concat_tables(edges).to_pylist()
    }
    assert actual_edges == {(4000, basin_id, 3.5) for basin_id in range(0, 1600, 2)}


def test_scan_memory_is_bounded_when_queries_overlap_all_tiles():
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(2048 + 16_000, 29)), [2048]
    )
    block = TiledBlock(points, 8)
    pairs, peak_mb = measure_peak_memory_mb(
        lambda: NearestScan(block, queries, np.full(16_000, np.inf), 1, 0).pairs()
    )
    assert peak_mb < 80
    assert_nearest_found(pairs, queries, points, 1)


def test_edge_search_memory_is_bounded_when_probes_overlap_all_tiles(monkeypatch):
    monkeypatch.setattr(
        "shopstrata.operators.density.reachability.TiledBlock",
        lambda vectors: TiledBlock(vectors, 8),
    )
    points = pa.table(basin(0, 2048, 0.1, matrix_column))
    probes = pa.table(
        basin(4000, 16_000, 0.1, pack_rows)
        | {"limits": pack_rows(np.tile([0.0, 1.2], (16_000, 1)))}
    )
    edges, peak_mb = measure_peak_memory_mb(
        lambda: list(
            _find_lighter_edges_in_block(points, iter(probes.to_batches()), 0.0)
        )
    )
    assert peak_mb < 80
    block = TiledBlock(unpack_rows(points["vector"]))
    scan = NearestScan(block, unpack_rows(probes["vector"]), np.full(16_000, 1.2), 1, 0)
    assert min(pa.concat_tables(edges)["weight"].to_pylist()) == scan.pairs()[2].min()
