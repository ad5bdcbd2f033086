from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.operators.density import reachability
from shopstrata.operators.density.anchors import Anchors
from shopstrata.operators.density.bands import merge
from shopstrata.operators.density.basins import compute_core_distances
from shopstrata.operators.density.hierarchy import _merge_bands
from shopstrata.operators.density.model import DensityClustering, DensityModel
from shopstrata.operators.density.reachability import build_reachability_tree
from shopstrata.operators.spatial.blocks import DEFAULT_LIMITS
from shopstrata.queries import clusters, neighbors
from shopstrata.queries.tables import Tables
from tests import brute_force
from tests.comparing import (
    as_arrays,
    make_vectors_df,
    computed_ahead,
    file_mtimes,
    sorted_rows,
)
from tests.point_sets import (
    POINT_SETS,
    TINY_BUDGET,
    blobs,
    hot_point,
    make_ids,
    islands,
    lattice,
    make_query_points,
)

# Pair TINY_BUDGET with small clusters to force join-based graph contraction and a multi-band hierarchy.
CASES = [
    *product(POINT_SETS, [DensityClustering(20), DensityClustering(25, 2)]),
    (blobs, DensityClustering(5, 3, budget=TINY_BUDGET)),
    (lattice, DensityClustering(4, 2, budget=TINY_BUDGET)),
]
CASE_IDS = [
    f"{make.__name__}-{settings.min_cluster_size}-{settings.neighbor_rank}"
    for make, settings in CASES
]


def assert_same_hierarchy(rows: list[tuple], expected: brute_force.Hdbscan) -> None:
    """Assert that the hierarchies match, allowing floating-point summation error only in the stabilities."""
    assert rows == [
        (*row[:5], pytest.approx(row[5], rel=1e-9, abs=1e-9), row[6])
        for row in expected.tree_rows()
    ]


def assert_spanning_tree(
    rows: list[tuple], ids: list, points: np.ndarray, k: int, rtol: float = 0.0
) -> None:
    weights = brute_force.reachability(points, k)
    index_by_id = {shop_id: index for index, shop_id in enumerate(ids)}
    assert [row[0] for row in rows] == list(range(1, len(ids)))
    assert rows == sorted(rows, key=lambda row: (row[3], row[1], row[2]))
    component = np.arange(len(ids))
    for _, src, dst, weight in rows:
        assert src < dst and weight == weights[index_by_id[src], index_by_id[dst]]
        component[component == component[index_by_id[dst]]] = component[
            index_by_id[src]
        ]
    assert len(set(component)) == 1
    assert (
        np.array([row[3] for row in rows])
        <= (1 + rtol) * np.sort(brute_force.prim_traversal(weights)[1])
    ).all()


@pytest.fixture(scope="module")
def fitted(spark):
    def fit_and_score(case):
        points = case[0]()
        queries = make_query_points(case[0]())
        result = case[1].fit(make_vectors_df(spark, make_ids(points), points))
        scored_df = result.model.assign(
            make_vectors_df(spark, make_ids(queries), queries)
        )
        return (
            result,
            sorted_rows(result.labels),
            sorted_rows(result.hierarchy.report()),
            sorted_rows(scored_df),
        )

    with computed_ahead(fit_and_score, reversed(CASES)) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids=CASE_IDS)
def test_hierarchy_labels_and_scores_match_brute_force(fitted, case):
    points, settings = case[0](), case[1]
    expected = brute_force.Hdbscan(
        points, settings.min_cluster_size, settings.min_samples
    )
    result, labels, hierarchy, scored_rows = fitted[case].result()
    assert_same_hierarchy(hierarchy, expected)
    assert labels == list(zip(make_ids(points), expected.labels, strict=True))
    assert [row[1:] for row in scored_rows] == expected.assign(
        make_query_points(points)
    )
    assert (result.clusters, result.noise_shops) == (
        expected.labels.max() + 1,
        (expected.labels < 0).sum(),
    )
    assert (
        settings.budget is DEFAULT_LIMITS
        or result.hierarchy.bound > 2 * settings.budget.graph_rows
    )


@pytest.mark.parametrize(
    ("make", "k", "budget"),
    [
        (hot_point, 10, DEFAULT_LIMITS),
        (lattice, 1, DEFAULT_LIMITS),
        (blobs, 8, TINY_BUDGET),
        (islands, 5, TINY_BUDGET),
    ],
)
def test_reachability_tree_is_minimum_spanning_tree(
    spark, monkeypatch, make, k, budget
):
    monkeypatch.setattr(reachability, "SCOUTING_BLOCKS", 2)
    points, ids = make(), make_ids(make())
    assert_spanning_tree(
        sorted_rows(
            build_reachability_tree(
                make_vectors_df(spark, ids, points), k, budget=budget
            )
        ),
        ids,
        points,
        k,
    )


@pytest.mark.parametrize("band_links", [7, 64])
def test_single_pass_band_merge_matches_sequential_merge(spark, band_links):
    rng, edges = np.random.default_rng(0), [{"node": 0, "target": 0, "weight": np.inf}]
    for node in range(2, 400, 2):
        parent_edge = edges[rng.integers(len(edges)) if rng.random() < 0.6 else -1]
        weight = min(parent_edge["weight"], 500.0) - rng.integers(1, 9)
        edges.append({"node": node, "target": parent_edge["node"], "weight": weight})
    min_weights = {edge["target"]: rng.choice([0.5, np.inf]) for edge in edges}
    for edge in edges:
        min_weights[edge["target"]] = min(min_weights[edge["target"]], edge["weight"])
    edges = [edge | {"floor": min_weights[edge["target"]]} for edge in edges]
    bands = list(
        _merge_bands(
            Anchors(200, spark.createDataFrame(pa.Table.from_pylist(edges)), None),
            band_links,
        )
    )
    assert len({frozenset(band_df.inputFiles()) for band_df in bands}) == 1

    edges = [
        edge | {"anchor": edge["target"], "split": edge["node"] + 1} for edge in edges
    ]
    edges.sort(key=lambda edge: (edge["weight"], edge["split"]))
    for band_df in bands:
        expected = merge(pa.Table.from_pylist(edges[:band_links])).to_pylist()
        assert band_df.toArrow().sort_by("node").to_pylist() == expected
        root_by_node, edges = {row["node"]: row["top"] for row in expected}, edges[
            band_links:
        ]
        edges = [
            edge
            | {
                end: root_by_node.get(edge[end], edge[end])
                for end in ("node", "target")
            }
            for edge in edges
        ]
    assert not edges


def test_clustering_matches_hand_computed_example(spark, tmp_path):
    vectors_df = make_vectors_df(
        spark,
        list("abcdefgh"),
        np.array([[0.0], [1], [3], [7], [20], [22], [25], [60]]),
    )
    result = DensityClustering(min_cluster_size=3, min_samples=2).fit(vectors_df)
    assert [
        distance for _, distance in sorted_rows(compute_core_distances(vectors_df, 2))
    ] == [3, 2, 3, 6, 5, 3, 5, 38]
    assert sorted_rows(result.labels) == list(
        zip("abcdefgh", [0, 0, 0, 0, 1, 1, 1, -1], strict=True)
    )
    assert [
        row[5] for row in sorted_rows(result.hierarchy.report())[1:]
    ] == pytest.approx([0.858974, 0.369231], abs=1e-6)

    result.model.save(str(tmp_path))
    saved_mtimes = file_mtimes(tmp_path)
    scored_df = DensityModel.load(spark, str(tmp_path)).assign(
        make_vectors_df(spark, list("xyz"), np.array([[2.0], [9], [40]]))
    )
    assert sorted_rows(scored_df) == [("x", 0, 1.0), ("y", 0, 0.375), ("z", -1, 0.0)]
    assert file_mtimes(tmp_path) == saved_mtimes


@pytest.mark.parametrize(
    "points",
    [np.zeros((0, 2)), np.eye(4), np.eye(5), np.ones((30, 2))],
    ids=["none", "few", "root", "equal"],
)
def test_all_shops_are_noise_without_cluster_split(spark, tmp_path, points):
    vectors_df = make_vectors_df(spark, make_ids(points), points)
    result = DensityClustering(5).fit(vectors_df)
    result.model.save(str(tmp_path))
    assert sorted_rows(result.labels) == [(shop_id, -1) for shop_id in make_ids(points)]
    assert_same_hierarchy(
        sorted_rows(result.hierarchy.report()), brute_force.Hdbscan(points, 5)
    )
    assert sorted_rows(DensityModel.load(spark, str(tmp_path)).assign(vectors_df)) == [
        (shop_id, -1, 0.0) for shop_id in make_ids(points)
    ]


@pytest.mark.parametrize("shops", [0, 1])
def test_empty_or_single_shop_input_has_no_core_distance_or_edges(spark, shops):
    vectors_df = make_vectors_df(spark, [7] * shops, np.ones((shops, 2)))
    assert sorted_rows(compute_core_distances(vectors_df, 50)) == [(7, None)] * shops
    assert sorted_rows(build_reachability_tree(vectors_df, 50)) == []


def test_rejects_invalid_min_cluster_size():
    with pytest.raises(ValueError, match="min_cluster_size"):
        DensityClustering(1)


class TestOnStoredEmbeddings:
    QUERIES = (
        clusters.min_cluster_size_sweep,
        clusters.assign_new_shops,
        clusters.nearest_segment_of_noise,
        clusters.density_clusters,
        clusters.cluster_hierarchy,
        neighbors.reachability_tree,
        neighbors.approx_reachability_tree,
        neighbors.core_distances,
    )

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, medium_data):
        with computed_ahead(
            lambda query: sorted_rows(query(spark, medium_data)), cls.QUERIES
        ) as futures:
            yield lambda query: futures[query].result()

    @pytest.fixture(scope="class")
    @classmethod
    def shops(cls, spark, medium_data):
        return as_arrays(Tables(spark, medium_data).embeddings())

    def test_core_distances(self, results, shops):
        assert results(neighbors.core_distances) == list(
            zip(shops[0], brute_force.cores(shops[1], 50), strict=True)
        )

    def test_exact_and_approx_reachability_trees(self, results, shops):
        assert_spanning_tree(results(neighbors.reachability_tree), *shops, 50)
        assert_spanning_tree(
            results(neighbors.approx_reachability_tree),
            *shops,
            50,
            neighbors.TREE_SLACK,
        )

    def test_clusters_and_scores(self, spark, medium_data, results, shops):
        expected = brute_force.Hdbscan(shops[1], 50)
        ids, scoring_points = as_arrays(
            Tables(spark, medium_data).embeddings("scoring_vectors")
        )
        assert_same_hierarchy(results(clusters.cluster_hierarchy), expected)
        assert results(clusters.density_clusters) == list(
            zip(shops[0], expected.labels, strict=True)
        )
        assert results(clusters.assign_new_shops) == [
            (shop_id, *score)
            for shop_id, score in zip(ids, expected.assign(scoring_points), strict=True)
        ]

    def test_finds_nearest_segment_for_noise_points(self, results, shops):
        ids, points = np.array(shops[0]), shops[1]
        labels = brute_force.Hdbscan(points, 50).labels
        is_noise = labels < 0
        nearest = brute_force.nearest_neighbors(
            ids[is_noise], points[is_noise], labels[~is_noise], points[~is_noise], 1
        )
        assert nearest and results(clusters.nearest_segment_of_noise) == [
            (shop_id, *neighbor) for shop_id, _, *neighbor in nearest
        ]

    def test_min_cluster_size_sweep(self, results, shops):
        expected = []
        for min_size in clusters.CLUSTER_SIZE_GRID:
            noise_count, *sizes = np.bincount(
                brute_force.Hdbscan(shops[1], min_size).labels + 1
            )
            expected.append(
                (
                    min_size,
                    len(sizes),
                    noise_count,
                    noise_count / len(shops[0]),
                    max(sizes, default=0),
                )
            )
        assert results(clusters.min_cluster_size_sweep) == expected
