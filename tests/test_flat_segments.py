import numpy as np
import pytest

from shopstrata.operators.centroids import (
    Centroids,
    NotConverged,
    fit_kmeans,
    build_nested_segments,
)
from shopstrata.operators.mixture import Mixture, fit_mixture
from shopstrata.queries import clusters
from shopstrata.queries.tables import Tables
from tests.brute_force import distance_matrix
from tests.comparing import as_arrays, make_vectors_df, sorted_rows

pytestmark = pytest.mark.filterwarnings(
    "error::shopstrata.operators.centroids.NotConverged"
)


@pytest.fixture(scope="module")
def shops(spark, medium_data):
    return as_arrays(Tables(spark, medium_data).embeddings())


def in_order_of_first_shop(labels) -> bool:
    return list(dict.fromkeys(labels)) == list(range(max(labels) + 1))


def kmeans_plus_plus_cost(points: np.ndarray, num_clusters: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < num_clusters:
        squared_distances = distance_matrix(points, centroids).min(axis=1) ** 2
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(100):
        assignments = distance_matrix(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in range(num_clusters)
            ]
        )
    return (distance_matrix(points, centroids).min(axis=1) ** 2).sum()


def log_densities(points: np.ndarray, responsibilities: np.ndarray) -> np.ndarray:
    """Return the weighted log densities of the Gaussian components estimated from the responsibilities."""
    columns = []
    for weights in responsibilities.T:
        centered = points - np.average(points, axis=0, weights=weights)
        covariance = np.cov(points.T, aweights=weights, bias=True) + 1e-6 * np.eye(
            points.shape[1]
        )
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        columns.append(
            np.log(weights.mean())
            - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(columns)


def test_kmeans_converges_near_reference_cost_and_is_deterministic(
    spark, medium_data, shops
):
    ids, points = shops
    actual_ids, labels, distances = map(
        np.array,
        zip(*sorted_rows(clusters.kmeans_segments(spark, medium_data)), strict=True),
    )
    centroid_distances = distance_matrix(
        points,
        np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)]),
    )
    assert actual_ids.tolist() == ids and in_order_of_first_shop(labels)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), labels])
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (distances**2).sum() <= 1.1 * min(
        kmeans_plus_plus_cost(points, 4, seed) for seed in range(10)
    )
    repartitioned_result = fit_kmeans(
        make_vectors_df(spark, ids, points).repartition(5), 4
    )
    assert [
        row[1] for row in sorted_rows(repartitioned_result.labels())
    ] == labels.tolist()


def test_mixture_converges_to_local_optimum(spark, medium_data, shops):
    actual = np.array(
        [row[1:] for row in sorted_rows(clusters.mixture_segments(spark, medium_data))]
    )
    labels = actual[:, 0]
    responsibilities = actual[:, 1:]
    points = shops[1]
    assert responsibilities.sum(axis=1) == pytest.approx(1) and np.array_equal(
        labels, responsibilities.argmax(axis=1)
    )
    assert (np.diff(responsibilities.sum(axis=0)) <= 0).all()
    refit_log_probs = log_densities(points, responsibilities)
    assert (refit_log_probs.argmax(axis=1) == labels).mean() >= 0.98
    assert (
        np.logaddexp.reduce(refit_log_probs, axis=1).sum()
        > log_densities(points, np.ones((len(points), 1))).sum()
    )


def test_hierarchical_segments_are_nested_and_near_reference_cost(
    spark, medium_data, shops
):
    ids, points = shops
    actual_ids, *levels = map(
        np.array,
        zip(
            *sorted_rows(clusters.hierarchical_segments(spark, medium_data)),
            strict=True
        ),
    )
    assert actual_ids.tolist() == ids and [len(set(level)) for level in levels] == [
        2,
        4,
        8,
        16,
    ]
    assert (
        all(map(in_order_of_first_shop, levels))
        and len(set(zip(*levels, strict=True))) == 16
    )
    for level in levels:
        cost = sum(
            points[level == label].var(axis=0).sum() * (level == label).sum()
            for label in set(level)
        )
        assert cost < 1.35 * kmeans_plus_plus_cost(points, len(set(level)), 0)


def test_fit_warns_when_iteration_limit_is_reached(spark, shops):
    vectors_df = make_vectors_df(spark, *shops)
    with pytest.warns(NotConverged, match="k-means was stopped after 2"):
        build_nested_segments(vectors_df, [8], max_iterations=2)
    with pytest.warns(NotConverged, match="mixture was stopped after 2"):
        fit_mixture(vectors_df, 4, max_steps=2)


@pytest.mark.parametrize(
    "points",
    [np.zeros((0, 2)), np.array([[5.0, 5], [0, 0], [0, 0]])],
    ids=["none", "two points"],
)
def test_fewer_distinct_points_than_segments(spark, tmp_path, points):
    vectors_df = make_vectors_df(spark, list(range(len(points))), points)
    result = fit_kmeans(vectors_df, 4, restarts=2)
    result.centres.save(spark, str(tmp_path / "centres"))
    assigned_df = (
        Centroids.load(spark, str(tmp_path / "centres"))
        .assign(vectors_df)
        .drop("vector")
    )
    assert (
        sorted_rows(result.labels())
        == sorted_rows(assigned_df)
        == [(0, 0, 0.0), (1, 1, 0.0), (2, 1, 0.0)][: len(points)]
    )
    assert (
        sorted_rows(build_nested_segments(vectors_df, [1, 3]))
        == [(0, 0, 0), (1, 0, 1), (2, 0, 1)][: len(points)]
    )
    fit_mixture(vectors_df, 4).save(spark, str(tmp_path / "mixture"))
    scored_rows = sorted_rows(
        Mixture.load(spark, str(tmp_path / "mixture")).assign(vectors_df)
    )
    assert [sum(row[2:]) for row in scored_rows] == pytest.approx([1] * len(points))
    assert len({row[1] for row in scored_rows}) == len(np.unique(points, axis=0))
