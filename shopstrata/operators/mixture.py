"""Gaussian mixtures fitted by expectation-maximisation (EM), with one Spark job per step.

MLlib's implementation cannot regularise covariance matrices, which are singular for layer-normalised embeddings.
"""

import math
import warnings
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shopstrata.functions.arrays import deterministic_matmul
from shopstrata.functions.wide import map_vectors, vector_element_exprs
from shopstrata.operators.centroids import NotConverged, fit_kmeans
from shopstrata.operators.shards import SHARD_ROWS, Shards, sharded
from shopstrata.schema import SHOP_ID
from shopstrata.sources.tensors import read_tensors, write_tensors

COVARIANCE_FLOOR = 1e-6
MAX_STEPS = 1000

# EM converges when a step's gain in mean log-likelihood and its share of reassigned shops are both below tolerance.
LIKELIHOOD_TOLERANCE = 1e-3
REASSIGNMENT_TOLERANCE = 0.005


@dataclass(frozen=True)
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**read_tensors(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_tensors(spark, vars(self), path)

    def posteriors(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's posterior component probabilities and its log-likelihood."""
        log_joint = np.empty((len(vectors), len(self.weights)))
        for component, (weight, mean, covariance) in enumerate(
            zip(self.weights, self.means, self.covariances, strict=True)
        ):
            variances, eigenvectors = np.linalg.eigh(covariance)
            variances = np.maximum(variances, COVARIANCE_FLOOR)
            mahalanobis_sq = deterministic_matmul(
                np.square(deterministic_matmul(vectors - mean, eigenvectors)),
                1 / variances[:, None],
            )[:, 0]
            log_joint[:, component] = (
                np.log(weight)
                - (mahalanobis_sq + np.log(2 * np.pi * variances).sum()) / 2
            )
        max_log_joint = log_joint.max(axis=1, keepdims=True)
        scaled_joint = np.exp(log_joint - max_log_joint)
        normaliser = scaled_joint.sum(axis=1, keepdims=True)
        return scaled_joint / normaliser, (max_log_joint + np.log(normaliser))[:, 0]

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``shop_id``, the most probable ``cluster`` and the component probabilities ``p0, p1, ...``."""
        scored = vectors.select(
            SHOP_ID,
            map_vectors(lambda batch: self.posteriors(batch)[0], "vector").alias("p"),
        )
        cluster_expr = "int(array_position(p, array_max(p)) - 1) AS cluster"
        probability_columns = [
            f"p{component}" for component in range(len(self.weights))
        ]
        return scored.selectExpr(
            SHOP_ID, cluster_expr, *vector_element_exprs("p", probability_columns)
        )


def _run_em_step(
    shards: Shards, mixture: Mixture, prev_mixture: Mixture
) -> tuple[Mixture, float, float]:
    """Run one EM step.

    Return the updated mixture, the mean log-likelihood of ``mixture``, and the share of shops reassigned between
    ``prev_mixture`` and ``mixture``.
    """
    num_components, dimensions = mixture.means.shape

    def compute_shard_stats(_: int, vectors: np.ndarray) -> np.ndarray:
        responsibilities, log_likelihood = mixture.posteriors(vectors)
        num_reassigned = np.count_nonzero(
            responsibilities.argmax(axis=1)
            != prev_mixture.posteriors(vectors)[0].argmax(axis=1)
        )
        # Moments about the current means. Prepending a 1 gives the count, sum and scatter in one matrix product.
        offsets = (
            np.pad(vectors - mean, [(0, 0), (1, 0)], constant_values=1)
            for mean in mixture.means
        )
        moments = [
            offset.T * weights @ offset
            for offset, weights in zip(offsets, responsibilities.T, strict=True)
        ]
        return np.concatenate(
            [[len(vectors), log_likelihood.sum(), num_reassigned], *moments], axis=None
        )

    sums = shards.total(compute_shard_stats)
    moments = sums[3:].reshape(num_components, dimensions + 1, dimensions + 1)
    soft_counts = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
    moments = moments / soft_counts[:, None, None]
    shift = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - shift[:, :, None] * shift[:, None, :]
        + COVARIANCE_FLOOR * np.eye(dimensions)
    )
    return (
        Mixture(soft_counts / soft_counts.sum(), mixture.means + shift, covariances),
        sums[1] / sums[0],
        sums[2] / sums[0],
    )


def fit_mixture(
    vectors: DataFrame, num_components: int, seed: int = 42, max_steps: int = MAX_STEPS
) -> Mixture:
    """Fit a full-covariance Gaussian mixture to ``shop_id, vector``, initialised with k-means.

    Components are ordered by descending weight. Warns with ``NotConverged`` if the tolerances are not met within
    ``max_steps``.
    """
    kmeans = fit_kmeans(vectors, num_components, seed, restarts=1)
    shop_count = int(kmeans.sizes.sum())
    dimensions = kmeans.centres.means.shape[1]
    # Near-zero covariances make the first step a hard assignment to the nearest centroid.
    initial_covariances = np.tile(
        COVARIANCE_FLOOR * np.eye(dimensions), (num_components, 1, 1)
    )
    means = np.resize(kmeans.centres.means, (num_components, dimensions))
    mixture = Mixture(
        np.full(num_components, 1 / num_components), means, initial_covariances
    )
    if not shop_count:
        return mixture
    shard_count = max(math.isqrt(shop_count) // 32, math.ceil(shop_count / SHARD_ROWS))
    with sharded(
        kmeans.shops, pmod(xxhash64(SHOP_ID), lit(shard_count)), shard_count
    ) as shards:
        prev_mixture, prev_log_likelihood = mixture, -math.inf
        for _ in range(max_steps):
            next_mixture, log_likelihood, reassigned_share = _run_em_step(
                shards, mixture, prev_mixture
            )
            converged = (
                log_likelihood - prev_log_likelihood < LIKELIHOOD_TOLERANCE
                and reassigned_share < REASSIGNMENT_TOLERANCE
            )
            prev_mixture, mixture, prev_log_likelihood = (
                mixture,
                next_mixture,
                log_likelihood,
            )
            if converged:
                break
        else:
            warnings.warn(
                f"the mixture was stopped after {max_steps} steps",
                NotConverged,
                stacklevel=2,
            )
    order = np.argsort(-mixture.weights, kind="stable")
    return Mixture(
        prev_mixture.weights[order],
        prev_mixture.means[order],
        prev_mixture.covariances[order],
    )
