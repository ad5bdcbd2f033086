"""A Python worker uses little memory beyond its block or shard, regardless of their size."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.functions.arrays import (
    matrix_column,
    pack_ragged,
    pack_rows,
    with_columns,
)
from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.autoencoder.training import TrainingSet, TrainingSettings
from shopstrata.operators.density.basins import _assign_basins
from shopstrata.operators.density.reachability import _find_lighter_edges_in_block
from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS, Budget, Grid
from shopstrata.operators.spatial.neighbors import _SearchKernels, find_nearest_shops
from shopstrata.operators.spatial.splits import SplitTree
from tests import brute_force
from tests.comparing import make_vectors_df, physical_plan
from tests.point_sets import blobs, make_ids
from tests.test_search_memory import basin, measure_peak_memory_mb

RECORD_DTYPE = np.dtype([("key", np.int64), ("distance", np.float64)])


def make_merge_step(vectors, k, shops_per_point=1):
    """Return a callable that runs the final merge step of the neighbor search on a single block."""
    keys = np.arange(len(vectors) * shops_per_point).reshape(len(vectors), -1)
    zeros = np.zeros(len(vectors), np.int32)
    points = pa.table(
        {"point": keys[:, 0], "vector": pack_rows(vectors), "keys": matrix_column(keys)}
    )
    grid = Grid(SplitTree.grow(vectors, 0), np.arange(2))
    kernels = _SearchKernels(
        grid, k, 0.0, RECORD_DTYPE, points.column_names, DEFAULT_LIMITS.portion_pairs
    )
    query_batches = kernels.start_at_home(
        iter(with_columns(points, block=zeros, task=zeros).to_batches())
    )
    merge_batches = [
        batch.append_column("shortlist", pa.repeat(b"", len(batch)))
        for batch in query_batches
    ]
    return lambda: list(kernels.merge(points, iter(merge_batches)))


@pytest.mark.parametrize("shops_per_point", [1, 2, 7])
def test_full_chunk_merge_memory_is_proportional_to_output_size(shops_per_point):
    vectors = np.random.default_rng(0).normal(size=(10_000, 5))
    [(_, neighbors)], peak_mb = measure_peak_memory_mb(
        make_merge_step(vectors, 51, shops_per_point)
    )
    assert peak_mb < 3 * neighbors.nbytes / 1e6
    exact_distances = brute_force.distance_matrix(vectors[::200], vectors).repeat(
        shops_per_point, axis=1
    )
    assert (
        neighbors["key"][::200].tolist()
        == exact_distances.argsort(axis=1, kind="stable")[:, :51].tolist()
    )


def test_validation_does_not_copy_shard():
    shard = np.random.default_rng(0).normal(size=(50_000, 29))
    network = Network.fresh(29, 5, 0)
    validation_set = TrainingSet(
        SimpleNamespace(total=lambda summarize: summarize(0, shard)), 0, 0, len(shard)
    )
    run, peak_mb = measure_peak_memory_mb(
        lambda: validation_set.refit(network, TrainingSettings(max_epochs=1))
    )
    assert peak_mb < shard.nbytes / 2e6
    assert run.best.val_loss == pytest.approx(
        np.square(network.errors(shard)).mean() + network.penalty, rel=1e-12
    )
    assert run.best.val_mae == pytest.approx(
        np.abs(network.errors(shard)).mean(), rel=1e-12
    )


def test_basin_assignment_uses_less_memory_than_neighbor_array():
    [(points, neighbors)] = make_merge_step(
        np.random.default_rng(0).normal(size=(10_000, 5)), 51
    )()
    assignments, peak_mb = measure_peak_memory_mb(
        lambda: _assign_basins(points, neighbors)
    )
    assert peak_mb < neighbors.nbytes / 1e6
    densest_indices = np.lexsort(
        (neighbors["key"], assignments["core"][neighbors["key"]])
    )[:, 0]
    assert (
        assignments["uphill"].tolist()
        == neighbors["key"][np.arange(10_000), densest_indices].tolist()
    )


def test_candidate_edge_scoring_stays_within_neighbor_search_memory_budget():
    points = pa.concat_tables(
        pa.table(basin(basin_id, 2, 0.1, matrix_column))
        for basin_id in range(0, 400, 2)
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
    assert peak_mb < 20
    assert set(pa.concat_tables(edges)["right"].to_pylist()) == set(range(0, 400, 2))


def test_merge_memory_is_bounded_for_long_candidate_lists_from_many_blocks():
    num_queries, num_blocks, k = 2500, 8, 201
    records = np.empty((num_blocks, num_queries, k), RECORD_DTYPE)
    records["key"] = np.arange(records.size).reshape(records.shape)
    records["distance"] = np.random.default_rng(0).uniform(size=records.shape)
    slots = np.tile(np.arange(num_queries), num_blocks + 1)
    columns = {
        "vector": [b""] * num_queries + [None] * (num_blocks * num_queries),
        "portion": np.zeros_like(slots),
        "slot": slots,
        "radius": np.ones(len(slots)),
        "shortlist": pack_ragged(
            records, np.repeat([0, k], [num_queries, num_blocks * num_queries])
        ),
    }
    kernels = _SearchKernels(
        None, k, 0.0, RECORD_DTYPE, ["vector"], DEFAULT_LIMITS.portion_pairs
    )
    batches = pa.table(columns).to_batches(10_000)
    [(_, neighbors)], peak_mb = measure_peak_memory_mb(
        lambda: list(kernels.merge(pa.table({}), iter(batches)))
    )
    assert peak_mb < 60
    expected_distances = np.sort(np.hstack(records["distance"]))[:, :k]
    assert np.array_equal(neighbors["distance"], expected_distances)
    assert np.array_equal(
        records["distance"].take(neighbors["key"]), expected_distances
    )


@pytest.mark.parametrize(
    "budget",
    [DEFAULT_LIMITS, Budget(task_probes=100)],
    ids=["few queries", "many queries"],
)
def test_find_nearest_shops_uses_one_python_worker_per_task(spark, monkeypatch, budget):
    points, plans = blobs(), []
    shops_df = make_vectors_df(spark, make_ids(points), points)
    original_checkpoint = type(shops_df).checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(shops_df), "checkpoint", checkpoint_spy)
    assert find_nearest_shops(shops_df, shops_df, 1, budget).filter(
        "distance = 0"
    ).count() == len(points)
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
    assert not any("ArrowEvalPython" in plan and "MapInArrow" in plan for plan in plans)
