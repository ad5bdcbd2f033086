from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS, Budget, Grid
from shopstrata.operators.spatial.index import ShopIndex
from shopstrata.operators.spatial.neighbors import (
    KnnJoin,
    find_similar_shops_with_recall_check,
    find_nearest_shops,
    find_similar_shops,
)
from shopstrata.operators.spatial.tiles import NearestScan, TiledBlock
from shopstrata.queries import neighbors
from shopstrata.queries.tables import Tables
from tests import brute_force
from tests.comparing import as_arrays, make_vectors_df, computed_ahead, sorted_rows
from tests.point_sets import (
    POINT_SETS,
    TINY_BUDGET,
    blobs,
    clustered_points,
    diffuse_points,
    hot_point,
    make_ids,
    lattice,
    make_query_points,
)

CASES = list(product(POINT_SETS, [DEFAULT_LIMITS, TINY_BUDGET]))
CASE_IDS = [
    f"{make_points.__name__}-{'tiny' if limits is TINY_BUDGET else 'default'}"
    for make_points, limits in CASES
]


@pytest.fixture(scope="module")
def searched(spark):
    def run_searches(case):
        make_points, limits = case
        points = make_points()
        queries = make_query_points(make_points())
        reference_df = make_vectors_df(spark, make_ids(points), points)
        query_df = make_vectors_df(spark, make_ids(queries), queries)
        return sorted_rows(
            find_similar_shops(reference_df, 10, budget=limits)
        ), sorted_rows(find_nearest_shops(query_df, reference_df, 70, limits))

    with computed_ahead(run_searches, CASES) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids=CASE_IDS)
def test_searches_match_brute_force_exactly(searched, case):
    points = case[0]()
    queries = make_query_points(case[0]())
    similar, nearest = searched[case].result()
    assert similar == brute_force.nearest_neighbors(
        make_ids(points), points, make_ids(points), points, 10, skip_self=True
    )
    assert nearest == brute_force.nearest_neighbors(
        make_ids(queries), queries, make_ids(points), points, 70
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.integers(1, 20),
    st.sampled_from([1e-9, 1, 1e6]),
    st.sampled_from([0, 1e6]),
)
def test_block_scan_finds_all_nearest_neighbors(seed, dimensions, k, scale, offset):
    rng = np.random.default_rng(seed)
    points, queries = np.split(
        np.round(rng.standard_cauchy((200, dimensions)), seed % 3) * scale + offset,
        [160],
    )
    query_idx, point_idx, distances = NearestScan(
        TiledBlock(points, 8), queries, np.full(40, np.inf), k, 0
    ).pairs()
    exact_distances = brute_force.distance_matrix(queries, points)
    assert np.array_equal(distances, exact_distances[query_idx, point_idx])
    assert set(
        zip(
            *np.nonzero(exact_distances <= np.sort(exact_distances)[:, [k - 1]]),
            strict=True,
        )
    ) <= set(zip(query_idx, point_idx, strict=True))


@pytest.mark.parametrize("shops", [0, 1, 3])
def test_fewer_shops_than_requested_neighbors(spark, shops):
    points = blobs()[:shops]
    ids = make_ids(points)
    reference_df = make_vectors_df(spark, ids, points)
    assert sorted_rows(
        find_similar_shops(reference_df, 10)
    ) == brute_force.nearest_neighbors(ids, points, ids, points, 10, skip_self=True)
    query_df = make_vectors_df(spark, [1], np.ones((1, 3)))
    assert sorted_rows(
        find_nearest_shops(query_df, reference_df, 10)
    ) == brute_force.nearest_neighbors([1], np.ones((1, 3)), ids, points, 10)


def test_string_ids_break_ties_lexicographically(spark):
    points = lattice()[:120]
    ids = sorted(f"shop {i}" for i in range(len(points)))
    actual = sorted_rows(find_similar_shops(make_vectors_df(spark, ids, points), 4))
    assert actual == brute_force.nearest_neighbors(
        ids, points, ids, points, 4, skip_self=True
    )


def test_index_deduplicates_hot_point_and_bounds_block_size(spark):
    points = hot_point()
    index = ShopIndex.build(
        make_vectors_df(spark, make_ids(points), points), 5, TINY_BUDGET
    )
    [hot_row] = index.points.table.where("shops > 1").collect()
    assert (hot_row.shops, len(hot_row["keys"])) == (160, 5)
    block_sizes = index.points.table.groupBy("block").count().collect()
    assert max(count for _, count in block_sizes) <= 2 * TINY_BUDGET.block_points


def test_extents_prune_more_blocks_than_split_bounds_on_clustered_data(spark):
    points = clustered_points(16_000)
    grid = ShopIndex.build(
        make_vectors_df(spark, make_ids(points), points), 1, Budget(block_points=500)
    ).points.grid
    queries = points[::100]
    radii = np.sort(brute_force.distance_matrix(queries, points))[:, 50]
    extent_fanout, split_fanout = (
        len(regions.within(queries, lambda query_idx, _: radii[query_idx])[0])
        / len(queries)
        for regions in (grid.regions, grid.tree.regions())
    )
    assert grid.tree.leaves == 32 and extent_fanout < 4 < split_fanout


@pytest.mark.parametrize("shops", [16_000, 128_000])
def test_query_fanout_stays_low_at_scale_without_initial_radius(spark, shops):
    points = clustered_points(shops)
    grid = ShopIndex.build(
        make_vectors_df(spark, make_ids(points), points), 1, Budget(block_points=1000)
    ).points.grid
    queries = points[:: shops // 100]
    point_cells = grid.tree.locate(grid.tree.project(points))
    required_cells = point_cells[
        np.argpartition(brute_force.distance_matrix(queries, points), 50)[:, :50]
    ]
    query_idx, routed_cells = Grid.from_tensors(grid.tensors()).cells_with_nearest(
        queries, np.full(len(queries), np.inf), 50
    )
    assert all(
        set(required_cells[i]) <= set(routed_cells[query_idx == i])
        for i in range(len(queries))
    )
    assert grid.tree.leaves == shops // 1000 and len(query_idx) < 8 * len(queries)


@pytest.mark.parametrize("balls", [1, 40])
def test_grid_bounding_balls_respect_limit_and_count_all_points(spark, balls):
    points = clustered_points(4000)
    limits = Budget(block_points=500, grid_balls=balls)
    grid = ShopIndex.build(
        make_vectors_df(spark, make_ids(points), points), 1, limits
    ).points.grid
    assert len(grid.extents.radii) <= max(
        balls, grid.blocks
    ) and grid.extents.sizes.sum() == len(points)


@pytest.mark.parametrize(("rank", "slack"), [(2, 1.0), (5, 1.0), (8, 1000.0)])
def test_search_with_recall_check_meets_target_on_diffuse_data(spark, rank, slack):
    points = diffuse_points(17_000, rank)
    result_df = find_similar_shops_with_recall_check(
        make_vectors_df(spark, list(range(17_000)), points), 10, slack, 0.9
    )
    distances = np.array(
        [row[3] for row in sorted_rows(result_df.where("shop_id < 300"))]
    ).reshape(300, 10)
    assert (
        distances <= np.sort(brute_force.distance_matrix(points[:300], points))[:, [10]]
    ).mean() >= 0.9


def test_fewer_queries_than_blocks(spark):
    points = blobs()
    queries = np.array([[0.0, 0, 0], [400, 400, 400]])
    result_df = find_nearest_shops(
        make_vectors_df(spark, [1, 2], queries),
        make_vectors_df(spark, make_ids(points), points),
        5,
        TINY_BUDGET,
    )
    assert sorted_rows(result_df) == brute_force.nearest_neighbors(
        [1, 2], queries, make_ids(points), points, 5
    )


def test_duplicate_queries_collapse_into_few_searches(spark):
    points = blobs()
    knn_join = KnnJoin(
        ShopIndex.build(make_vectors_df(spark, make_ids(points), points), 1).points, 1
    )
    duplicates_df = spark.range(10_000).selectExpr(
        "id AS shop_id", "array(1D, 2D, 3D) AS vector"
    )
    result_df = knn_join.of_shops(
        duplicates_df,
        lambda _, batch: {"searches": np.full(len(batch), len(batch))},
        "searches bigint",
    )
    assert sorted_rows(result_df) == [(shop_id, 101) for shop_id in range(10_000)]


@pytest.mark.parametrize("broken", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_rejects_invalid_vectors(spark, broken):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, broken)], "shop_id bigint, vector array<double>"
    )
    with pytest.raises(ValueError, match="vectors"):
        find_similar_shops(vectors_df, 1)


def test_similar_shops_matches_brute_force_on_stored_embeddings(spark, medium_data):
    ids, points = as_arrays(Tables(spark, medium_data).embeddings())
    assert sorted_rows(
        neighbors.similar_shops(spark, medium_data)
    ) == brute_force.nearest_neighbors(ids, points, ids, points, 10, True)


def test_nearest_training_shops_returns_neighbors_only_for_unseen_shops(
    spark, odd_data
):
    tables = Tables(spark, odd_data)
    training = as_arrays(tables.scaler().vectors(tables.training_features()))
    unseen = as_arrays(
        tables.scaler().vectors(tables.scoring_features().where("shop_id >= 160"))
    )
    assert sorted_rows(
        neighbors.nearest_training_shops(spark, odd_data)
    ) == brute_force.nearest_neighbors(*unseen, *training, 10)


def test_approximate_search_meets_distance_bound_and_recall_target(spark, large_data):
    tables = Tables(spark, large_data)
    ids, points = as_arrays(tables.scaler().vectors(tables.training_features()))
    actual = neighbors.approx_similar_shops(spark, large_data).toArrow().to_pandas()
    actual = actual.sort_values(["shop_id", "neighbor_rank"])
    distances = actual.distance.to_numpy().reshape(len(ids), 10)
    neighbor_idx = np.searchsorted(ids, actual.neighbor_id).reshape(len(ids), 10)
    sample_idx = np.arange(0, len(ids), 40)
    exact_distances = brute_force.distance_matrix(points[sample_idx], points)
    exact_knn_distances = np.sort(exact_distances)[:, 1:11]
    assert np.array_equal(
        distances[sample_idx],
        np.take_along_axis(exact_distances, neighbor_idx[sample_idx], axis=1),
    )
    assert (
        distances[sample_idx] <= (1 + neighbors.NEIGHBOR_SLACK) * exact_knn_distances
    ).all()
    assert (distances[sample_idx] <= exact_knn_distances[:, -1:]).mean() >= 0.9
