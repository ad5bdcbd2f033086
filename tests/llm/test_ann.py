import math

import numpy as np
import pytest
from pyspark.sql.functions import array

from shopstrata.llm.ann.descent import run_nn_descent
from shopstrata.llm.ann.graph import NeighbourGraph
from shopstrata.llm.ann.lists import score_candidates
from shopstrata.llm.ann.vertices import Vertices, filter_valid_vectors
from shopstrata.runtime import create_small_dataframe
from tests.comparing import computed_ahead, sorted_rows
from tests.llm.corpora import with_conflicting_columns

RNG = np.random.default_rng(0)
DIFFUSE_ROWS = list(
    enumerate((RNG.normal(size=(2500, 24)) * RNG.lognormal(0, 0.2, (2500, 1))).tolist())
)
TIED_ROWS = list(
    enumerate(
        RNG.permutation(
            [[2.0, 2, 1]] * 60 + RNG.integers(1, 4, (120, 3)).tolist()
        ).tolist()
    )
)
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
    [1.0, 2.0, 3.0],
]
MINIMAL_ROWS = [(0, [1.0, 0.0]), (3, [-1.0, 1.0]), (-20, [1e30, 1e30])]


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    ).coalesce(2)
    return filter_valid_vectors(with_conflicting_columns(df), "vec_id", "embedding")


def brute_force_neighbors(rows, k):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    neighbors = []
    for query_id, point in sorted(row for row in rows if row[0] % 20 == 0):
        scores = points @ point
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        neighbors += [
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        ]
    return neighbors


@pytest.fixture(scope="module")
def searched(spark):
    cases = {
        "diffuse": (DIFFUSE_ROWS, {"degree": 12, "block_size": 256}, {"beam": 11}),
        "tied": (TIED_ROWS, {}, {}),
        "odd": (
            [
                *MINIMAL_ROWS,
                MINIMAL_ROWS[0],
                (None, [1.0, 1.0]),
                *((20 * n, v) for n, v in enumerate(INVALID_VECTORS, 1)),
            ],
            {},
            {},
        ),
        "one": (MINIMAL_ROWS[:1], {}, {}),
        "none": ([], {}, {}),
    }

    def search(name):
        rows, build_kwargs, search_kwargs = cases[name]
        vectors = make_vectors_df(spark, rows)
        return sorted_rows(
            NeighbourGraph.build(vectors, 10, **build_kwargs).search(
                vectors.filter("id % 20 = 0"), **search_kwargs
            )
        )

    with computed_ahead(search, cases) as futures:
        yield lambda name: futures[name].result()


def test_narrow_beam_widens_until_target_recall_is_reached(searched):
    actual = searched("diffuse")
    expected = brute_force_neighbors(DIFFUSE_ROWS, 10)
    points = dict(DIFFUSE_ROWS)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(points[row[0]], points[row[2]]) for row in actual], 1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_search_handles_ties_and_duplicate_vectors(searched):
    assert searched("tied") == brute_force_neighbors(TIED_ROWS, 10)


@pytest.mark.parametrize(("runners_up", "winners"), [(1, 20), (21, 15)])
def test_beam_widens_when_vector_shared_by_many_true_neighbors_is_missed(
    spark, runners_up, winners
):
    points = [
        [1.0, 0.0],
        *([n / 64, 1.0] for n in range(1, 30)),
        *[[2.0, 0.0]] * runners_up,
        *[[3.0, 0.0]] * winners,
    ]
    rows = list(enumerate(points))
    vectors = make_vectors_df(spark, rows)
    vertices = Vertices.of(vectors, 21, 256)
    # The graph has only self-loops, and the initial beam holds every vertex except the last, which scores highest.
    graph = NeighbourGraph(
        vertices,
        vertices.table.selectExpr("vertex", "array(vertex) AS links"),
        k=20,
        seed=0,
    )
    assert (
        sorted_rows(graph.search(vectors.filter("id = 0"), beam=vertices.count - 1))
        == brute_force_neighbors(rows, 20)[:20]
    )


def test_search_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    searched,
):
    assert searched("odd") == brute_force_neighbors(MINIMAL_ROWS, 10)
    assert searched("one") == searched("none") == []


def test_nn_descent_finds_nearly_all_true_edges(spark):
    points = RNG.normal(size=(1500, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vertices = Vertices.of(
        make_vectors_df(spark, list(enumerate(points.tolist()))), 1, 200
    )
    neighbor_lists = run_nn_descent(
        vertices, degree=10, tolerance=0.02, seed=0
    ).table.select("owner", "neighbours")
    expected = np.argsort(-points @ points.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected[owner]))
                for owner, actual in neighbor_lists.collect()
            ]
        )
        > 9.5
    )


def test_replicating_skewed_block_does_not_change_scored_candidates(spark):
    vertices = Vertices.of(make_vectors_df(spark, DIFFUSE_ROWS[:300]), 1, 4)
    pairs = vertices.table.selectExpr(
        "vertex AS owner", "vector", "0D AS bar", "explode(array(0, 1, vertex)) AS one"
    )
    requests = pairs.distinct().select(
        "*", array("one").alias("candidates"), vertices.block_of("one")
    )
    replicated, baseline = (
        sorted_rows(score_candidates(requests, count, vertices, 3))
        for count in (300, 1)
    )
    assert replicated == baseline and len(baseline) > 300
