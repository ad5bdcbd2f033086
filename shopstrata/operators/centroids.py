"""Centroid-based clustering that assigns every shop to a segment: flat (k-means) or hierarchical (Ward's method)."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit

from shopstrata.functions.arrays import to_matrix, to_numpy_array
from shopstrata.operators.shards import SHARD_ROWS
from shopstrata.runtime import checkpoint_with_metrics, map_concurrently
from shopstrata.schema import SHOP_ID
from shopstrata.sources.tensors import read_tensors, write_tensors

MAX_ITERATIONS = 1000
TOLERANCE = 1e-3


class NotConverged(RuntimeWarning):
    """Issued when a fit reaches its iteration limit before converging."""


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids, stored as one row of ``means`` per cluster."""

    means: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(read_tensors(spark, path)["means"])

    def save(self, spark: SparkSession, path: str) -> None:
        write_tensors(spark, {"means": self.means}, path)

    def distances(self) -> Column:
        """Return an array column of the Euclidean distances from ``vector`` to each centroid."""
        squared_distances = (
            " + ".join(
                f"pow(vector[{axis}] - {coord!r}D, 2)"
                for axis, coord in enumerate(mean)
            )
            for mean in self.means.tolist()
        )
        return F.expr(
            f"cast(array({', '.join(f'sqrt({expr})' for expr in squared_distances)}) AS array<double>)"
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as ``cluster``, and the ``distance`` to it."""
        return vectors.withColumn("_distances", self.distances()).selectExpr(
            *vectors.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster",
            "array_min(_distances) AS distance",
        )


@dataclass(frozen=True)
class KMeansFit:
    """K-means result: ``centres``, ``sizes``, and the ``shops`` with their ``cluster`` assignment.

    Clusters are numbered in order of their smallest shop id.
    """

    centres: Centroids
    sizes: np.ndarray
    shops: DataFrame

    def labels(self) -> DataFrame:
        """Return ``shop_id, cluster`` and the ``distance`` to that cluster's centroid."""
        return self.shops.select(
            SHOP_ID,
            "cluster",
            get(self.centres.distances(), "cluster").alias("distance"),
        )


def fit_kmeans(
    vectors: DataFrame,
    num_clusters: int,
    seed: int = 42,
    restarts: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Run MLlib k-means ``restarts`` times on ``shop_id, vector`` and return the lowest-cost fit.

    A run converges once no centroid moves by more than ``TOLERANCE`` times the square root of the total variance. If
    the best run reaches ``max_iterations`` instead, a ``NotConverged`` warning is issued.
    MLlib samples initial centroids per partition, so shops are first partitioned and sorted by id for reproducibility.
    """
    shops, stats = checkpoint_with_metrics(
        vectors.select(SHOP_ID, "vector"), count="count(*)", size="max(size(vector))"
    )
    num_shops = stats["count"]
    dimensions = stats["size"] or 1
    if not num_shops:
        return KMeansFit(
            Centroids(np.zeros((0, dimensions))),
            np.zeros(0),
            shops.withColumn("cluster", lit(0)),
        )
    num_partitions = max(math.isqrt(num_shops) // 64, math.ceil(num_shops / SHARD_ROWS))
    partitioned = shops.repartition(num_partitions, SHOP_ID).sortWithinPartitions(
        SHOP_ID
    )
    training_data = partitioned.select(
        array_to_vector("vector").alias("vector")
    ).persist()
    try:
        spread = math.sqrt(
            sum(
                shops.selectExpr(
                    *(f"var_pop(vector[{axis}])" for axis in range(dimensions))
                ).first()
            )
        )

        def fit_once(restart: int) -> tuple[float, int, list[np.ndarray]]:
            params = {
                "seed": seed + restart,
                "maxIter": max_iterations,
                "tol": TOLERANCE * spread,
            }
            model = KMeans(
                featuresCol="vector", k=num_clusters, initSteps=3, **params
            ).fit(training_data)
            return (
                model.summary.trainingCost,
                model.summary.numIter,
                model.clusterCenters(),
            )

        runs = map_concurrently(shops.sparkSession, fit_once, range(restarts))
    finally:
        training_data.unpersist()
    _, iterations, centroids = min(runs, key=lambda result: result[0])
    if iterations >= max_iterations:
        warnings.warn(
            f"k-means was stopped after {iterations} iterations",
            NotConverged,
            stacklevel=2,
        )
    return _renumber_clusters(
        Centroids(np.array(centroids)).assign(shops).drop("distance"),
        num_clusters,
        dimensions,
    )


def _renumber_clusters(
    assigned: DataFrame, num_clusters: int, dimensions: int
) -> KMeansFit:
    mean = F.expr(
        f"array({', '.join(f'avg(vector[{axis}])' for axis in range(dimensions))}) AS mean"
    )
    stats = assigned.groupBy("cluster").agg(
        mean, count("*").alias("size"), F.min(SHOP_ID).alias("first")
    )
    stats = stats.toArrow().sort_by("first")
    new_labels = np.zeros(num_clusters, dtype=int)
    new_labels[to_numpy_array(stats["cluster"])] = np.arange(stats.num_rows)
    shops = assigned.withColumn("cluster", get(lit(new_labels.tolist()), "cluster"))
    return KMeansFit(
        Centroids(to_matrix(stats["mean"])), to_numpy_array(stats["size"]), shops
    )


def _compute_ward_cuts(means: np.ndarray, sizes: np.ndarray) -> dict[int, np.ndarray]:
    """Merge clusters by Ward linkage and return each cluster's group label for every number of groups.

    A merged group keeps the lower index of the pair, so groups stay ordered by their smallest shop id.
    """
    means, sizes, labels = means.copy(), sizes.astype(float), np.arange(len(sizes))
    cuts = {len(sizes): labels}
    while len(sizes) > 1:
        cost = np.square(means[:, None] - means).sum(axis=2) / np.add.outer(
            1 / sizes, 1 / sizes
        )
        cost[np.tril_indices(len(sizes))] = np.inf
        target, source = np.unravel_index(cost.argmin(), cost.shape)
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
        cuts[len(sizes)] = labels = np.where(
            labels == source, target, labels - (labels > source)
        )
    return cuts


def build_nested_segments(
    vectors: DataFrame,
    levels: Sequence[int],
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``shop_id`` and a ``segment_of_<n>`` column per level, with finer segments nested within coarser ones.

    Spark first runs k-means with twice as many clusters as the finest level has. Only the resulting centroids are
    merged hierarchically.
    """
    kmeans_fit = fit_kmeans(
        vectors, 2 * max(levels), seed, restarts=1, max_iterations=max_iterations
    )
    cuts = _compute_ward_cuts(kmeans_fit.centres.means, kmeans_fit.sizes)

    def build_segment_column(level: int) -> Column:
        labels = lit(cuts[min(level, len(kmeans_fit.sizes))].tolist()).cast(
            "array<int>"
        )
        return get(labels, "cluster").alias(f"segment_of_{level}")

    return kmeans_fit.shops.select(SHOP_ID, *map(build_segment_column, sorted(levels)))
