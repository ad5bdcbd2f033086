"""Tests that kNN search limits query replication, never persists candidate lists and processes them in batches."""

import numpy as np

from shopstrata.operators.density.model import DensityClustering
from shopstrata.operators.spatial import neighbors
from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS, Budget, Grid
from shopstrata.operators.spatial.index import ShopIndex, checkpoint_packed_vectors
from shopstrata.operators.spatial.neighbors import KnnJoin
from shopstrata.runtime import checkpoint
from tests import brute_force
from tests.comparing import make_vectors_df, sorted_rows
from tests.point_sets import blobs, hot_point, make_ids, make_query_points


def test_block_count_stays_small_for_millions_of_shops(spark):
    vectors_df = spark.range(50_000).selectExpr(
        "id AS key", "array(rand(1), rand(2)) AS vector"
    )
    assert (
        Grid.fit(
            checkpoint_packed_vectors(vectors_df)[0], 2_000_000, 2, DEFAULT_LIMITS
        ).tree.leaves
        == 32
    )


def test_search_does_not_checkpoint_candidate_lists(spark, monkeypatch):
    checkpointed_dfs, points = [], blobs()
    monkeypatch.setattr(
        neighbors,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    shops_df = make_vectors_df(spark, make_ids(points), points)
    neighbors.find_nearest_shops(shops_df, shops_df, 100)
    assert [
        name
        for df in checkpointed_dfs
        for name, dtype in df.dtypes
        if dtype == "binary"
    ] == ["vector"]


def test_knn_join_processes_neighbors_in_bounded_batches(spark):
    shops_df = spark.range(3000).selectExpr(
        "id AS shop_id", "array(rand(1), rand(2)) AS vector"
    )
    index = ShopIndex.build(shops_df, 400, Budget(grid_cells=1))
    knn_join = KnnJoin(index.points, 400)
    batch_size_probe = (
        lambda _, batch: {"held": np.full(len(batch), batch.size)}
    ), "held bigint"
    for result_df in (
        knn_join.of_points(3000, *batch_size_probe),
        knn_join.of_shops(shops_df, *batch_size_probe),
    ):
        row_count, max_batch_size = result_df.selectExpr(
            "count(*)", "max(held)"
        ).first()
        assert row_count == 3000 and max_batch_size < 600_000


def test_small_batches_preserve_cluster_labels_and_scores(spark):
    points = hot_point()
    queries = make_query_points(hot_point())
    fit_result = DensityClustering(20, budget=Budget(portion_pairs=500)).fit(
        make_vectors_df(spark, make_ids(points), points)
    )
    expected = brute_force.Hdbscan(points, 20)
    scored_df = fit_result.model.assign(
        make_vectors_df(spark, make_ids(queries), queries)
    )
    assert [
        label for _, label in sorted_rows(fit_result.labels)
    ] == expected.labels.tolist()
    assert [row[1:] for row in sorted_rows(scored_df)] == expected.assign(queries)
