"""Fit and persist density-based clustering models, and assign new shops to their clusters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopstrata.operators.density.anchors import MIN_WEIGHT, find_anchors
from shopstrata.operators.density.bands import NO_NODE
from shopstrata.operators.density.basins import Basins, find_basins
from shopstrata.operators.density.hierarchy import (
    CLUSTER_SCHEMA,
    Hierarchy,
    condense_hierarchy,
)
from shopstrata.operators.density.reachability import build_basin_spanning_tree
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.operators.ordering import with_position
from shopstrata.operators.spatial.blocks import (
    DEFAULT_LIMITS,
    BlockedPoints,
    Budget,
    Grid,
)
from shopstrata.operators.spatial.index import ShopIndex
from shopstrata.operators.spatial.neighbors import KnnJoin, Neighbors
from shopstrata.runtime import map_concurrently
from shopstrata.schema import NOISE, SHOP_ID, Schema, to_ddl
from shopstrata.sources import versions
from shopstrata.sources.tensors import read_tensors, tensors_to_df

POINTS_SCHEMA: Schema = {
    "block": "bigint",
    "point": "bigint",
    "vector": "binary",
    "keys": "array<bigint>",
    "scoring_core": "double",
    "cluster": "int",
}
SEGMENTS_SCHEMA: Schema = {
    "cluster": "int",
    "size": "bigint",
    "birth_lambda": "double",
    "end_lambda": "double",
}

_SETTINGS = ("segment_count", "min_samples")


@dataclass(frozen=True)
class DensityModel:
    """The state needed for scoring: the distinct training points with their labels, and one row per selected cluster."""

    points: BlockedPoints
    segments: DataFrame
    segment_count: int
    min_samples: int

    def save(self, path: str) -> None:
        """Write the points, segments and grid tables as a single new version under ``path``."""
        spark = self.segments.sparkSession
        settings = {name: getattr(self, name) for name in _SETTINGS}
        tables = {
            "points": self.points.table.select(*POINTS_SCHEMA),
            "segments": self.segments.hint("rebalance"),
            "grid": tensors_to_df(spark, self.points.grid.tensors() | settings),
        }
        with versions.replacing(spark, path) as version_path:
            map_concurrently(
                spark,
                lambda name: tables[name].write.parquet(f"{version_path}/{name}"),
                tables,
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, budget: Budget = DEFAULT_LIMITS
    ) -> Self:
        version_path = versions.current_version_path(spark, path)
        tensors = read_tensors(spark, f"{version_path}/grid")
        points = spark.read.schema(to_ddl(POINTS_SCHEMA)).parquet(
            f"{version_path}/points"
        )
        segments = spark.read.schema(to_ddl(SEGMENTS_SCHEMA)).parquet(
            f"{version_path}/segments"
        )
        blocked_points = BlockedPoints(Grid.from_tensors(tensors), points, budget)
        return cls(
            blocked_points, segments, **{name: int(tensors[name]) for name in _SETTINGS}
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Predict ``shop_id, cluster, strength`` for each ``shop_id, vector`` independently, without updating the model.

        Each shop is matched to the neighbour with the highest lambda (inverse mutual reachability distance) among its
        ``2 * min_samples`` nearest training shops. It takes that neighbour's label if the lambda exceeds the cluster's
        ``birth_lambda``. Its strength is the ratio of the lambda to the cluster's ``end_lambda``, capped at 1.
        """
        if not self.segment_count:
            return vectors.select(
                SHOP_ID, lit(NOISE).alias("cluster"), lit(0.0).alias("strength")
            )
        min_samples = self.min_samples

        def match_neighbor(_: pa.Table, neighbors: Neighbors) -> dict[str, np.ndarray]:
            core_distance = neighbors["distance"].take(
                [min_samples], axis=1, mode="clip"
            )
            reachability = np.maximum(
                np.maximum(neighbors["distance"], neighbors["scoring_core"]),
                np.maximum(core_distance, MIN_WEIGHT),
            )
            best_indices = np.arange(len(reachability)), reachability.argmin(axis=1)
            return {
                "cluster": neighbors["cluster"][best_indices],
                "lambda": 1 / reachability[best_indices],
            }

        knn_join = KnnJoin(
            self.points,
            2 * min_samples,
            carried={"scoring_core": np.float64, "cluster": np.int32},
        )
        matches = knn_join.of_shops(
            vectors, match_neighbor, "cluster int, lambda double"
        )
        lookup_bytes = estimate_table_bytes(self.segment_count, len(SEGMENTS_SCHEMA))
        return lookup_join(
            matches, self.segments, ["cluster"], "left", lookup_bytes
        ).selectExpr(
            SHOP_ID,
            f"if(lambda > birth_lambda, cluster, {NOISE}) AS cluster",
            "if(lambda > birth_lambda, least(lambda / end_lambda, 1D), 0D) AS strength",
        )


@dataclass(frozen=True)
class DensityFit:
    """A fitted model with the training shops' ``labels`` (``shop_id, cluster``) and the cluster hierarchy."""

    model: DensityModel
    labels: DataFrame
    hierarchy: Hierarchy
    shops: int
    noise_shops: int
    largest_cluster: int

    @property
    def clusters(self) -> int:
        return self.model.segment_count

    @property
    def noise_ratio(self) -> float | None:
        return self.noise_shops / self.shops if self.shops else None

    def nearest_segments(self, vectors: DataFrame) -> DataFrame:
        """Return ``shop_id, nearest_cluster, distance`` based on each input shop's nearest non-noise training shop.

        Unlike scoring, this finds a segment at any distance. Both values are null only if the model has no clusters.
        """
        if not self.clusters:
            return vectors.selectExpr(
                SHOP_ID, "int(NULL) AS nearest_cluster", "double(NULL) AS distance"
            )

        def get_nearest_cluster(
            _: pa.Table, neighbors: Neighbors
        ) -> dict[str, np.ndarray]:
            return {
                "nearest_cluster": neighbors["cluster"][:, 0].copy(),
                "distance": neighbors["distance"][:, 0].copy(),
            }

        clustered_points = self.model.points.select("keys", "cluster").regridded(
            f"cluster != {NOISE}"
        )
        knn_join = KnnJoin(clustered_points, 1, carried={"cluster": np.int32})
        return knn_join.of_shops(
            vectors, get_nearest_cluster, "nearest_cluster int, distance double"
        )


@dataclass(frozen=True)
class DensityClustering:
    """HDBSCAN with Euclidean distance and excess-of-mass selection; the root is never selected as a cluster.

    ``min_samples``, the rank of the neighbour that defines the core distance, defaults to ``min_cluster_size``.
    A positive ``slack`` allows core distances and tree edge weights to be overestimated by a factor of up to
    ``1 + slack``, which prunes most of the search in high dimensions. With the default of 0 the result is exact.
    """

    min_cluster_size: int = 50
    min_samples: int | None = None
    slack: float = 0.0
    budget: Budget = DEFAULT_LIMITS

    def __post_init__(self) -> None:
        if self.min_cluster_size < 2 or self.neighbor_rank < 1 or self.slack < 0:
            raise ValueError(
                "min_cluster_size must be at least 2, min_samples at least 1 and slack at least 0"
            )

    @property
    def neighbor_rank(self) -> int:
        return self.min_cluster_size if self.min_samples is None else self.min_samples

    def fit(self, vectors: DataFrame) -> DensityFit:
        """Cluster ``shop_id, vector`` rows. Clusters are numbered from 0 by their smallest shop id; noise is -1."""
        return self.fit_sizes(vectors, [self.min_cluster_size])[0]

    def fit_sizes(
        self, vectors: DataFrame, min_cluster_sizes: Sequence[int]
    ) -> list[DensityFit]:
        """Fit one model per value in ``min_cluster_sizes``, reusing a single neighbour search."""
        estimators = [
            replace(self, min_cluster_size=size) for size in min_cluster_sizes
        ]
        ranks = [estimator.neighbor_rank for estimator in estimators]
        index = ShopIndex.build(vectors, 2 * max(ranks), self.budget)
        basins_by_rank = (
            find_basins(index, ranks, self.slack)
            if index.shop_count >= min(min_cluster_sizes)
            else {}
        )
        return map_concurrently(
            vectors.sparkSession,
            lambda estimator: estimator._labelled(index, basins_by_rank),
            estimators,
        )

    def _labelled(
        self, index: ShopIndex, basins_by_rank: dict[int, Basins]
    ) -> DensityFit:
        hierarchy = self._hierarchy(index, basins_by_rank)
        selected_clusters = with_position(
            hierarchy.clusters.filter("owner = node"), ["first_key"], "position"
        )
        segments = selected_clusters.withColumn(
            "cluster", (col("position") - 1).cast("int")
        )
        lookup_bytes = estimate_table_bytes(hierarchy.bound, 2)
        node_labels = lookup_join(
            hierarchy.clusters,
            segments.select("owner", "cluster"),
            ["owner"],
            size=lookup_bytes,
        )
        labelled_points = lookup_join(
            hierarchy.points,
            node_labels.select("node", "cluster"),
            ["node"],
            "left",
            lookup_bytes,
        )
        points = replace(index.points, table=labelled_points.fillna(NOISE, "cluster"))

        segment_count, clustered_count, largest_size = (
            segments.coalesce(1)
            .selectExpr("count(*)", "sum(size)", "max(size)")
            .first()
        )
        model = DensityModel(
            points, segments.select(*SEGMENTS_SCHEMA), segment_count, self.neighbor_rank
        )
        labels = index.with_ids(index.per_shop(points.table, "cluster"))
        return DensityFit(
            model,
            labels,
            hierarchy,
            index.shop_count,
            index.shop_count - (clustered_count or 0),
            largest_size or 0,
        )

    def _hierarchy(
        self, index: ShopIndex, basins_by_rank: dict[int, Basins]
    ) -> Hierarchy:
        if index.shop_count < self.min_cluster_size:
            points = index.points.table.withColumns(
                {"node": lit(NO_NODE), "scoring_core": lit(0.0)}
            )
            return Hierarchy(
                points.sparkSession.createDataFrame([], CLUSTER_SCHEMA), points, 0
            )
        basins = basins_by_rank[self.neighbor_rank]
        anchors = find_anchors(
            basins.points.table,
            build_basin_spanning_tree(basins),
            self.min_cluster_size,
        )
        hierarchy = condense_hierarchy(anchors, self.budget.graph_rows)
        points = basins.points.select("shops", "keys", "scoring_core").table
        return replace(hierarchy, points=points.join(hierarchy.points, "point"))


DEFAULT_CLUSTERING = DensityClustering()
