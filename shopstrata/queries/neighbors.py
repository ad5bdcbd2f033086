"""Queries for nearest-neighbour search and the core distances and spanning trees used in density clustering."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.density import basins, reachability
from shopstrata.operators.density.model import DEFAULT_CLUSTERING
from shopstrata.operators.spatial import neighbors
from shopstrata.queries.tables import Tables
from shopstrata.schema import SHOP_ID

NEIGHBOR_COUNT = 10
MIN_NEIGHBOR_RECALL = 0.9

# Guaranteed error bounds: neighbour distance is at most 2x the exact one; tree weight is at most 2% above the minimum.
NEIGHBOR_SLACK = 1.0
TREE_SLACK = 0.02


def similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's ten nearest neighbours in the latent space."""
    return neighbors.find_similar_shops(
        Tables(spark, data_dir).embeddings(), NEIGHBOR_COUNT
    )


def approx_similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's ten approximate nearest neighbours over all scaled features, checking for 90% recall."""
    tables = Tables(spark, data_dir)
    vectors = tables.scaler().vectors(tables.training_features())
    return neighbors.find_similar_shops_with_recall_check(
        vectors, NEIGHBOR_COUNT, NEIGHBOR_SLACK, MIN_NEIGHBOR_RECALL
    )


def nearest_training_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest training shops in scaled feature space for each new shop in the scoring set."""
    tables = Tables(spark, data_dir)
    scaler = tables.scaler()
    training_shops = tables.training_features()
    new_shops = tables.scoring_features().join(training_shops, SHOP_ID, "left_anti")
    return neighbors.find_nearest_shops(
        scaler.vectors(new_shops), scaler.vectors(training_shops), NEIGHBOR_COUNT
    )


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's core distance: the distance to its 50th nearest neighbour in the latent space."""
    return basins.compute_core_distances(
        Tables(spark, data_dir).embeddings(), DEFAULT_CLUSTERING.neighbor_rank
    )


def reachability_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mutual reachability minimum spanning tree. Cutting it at any weight gives that level's clusters."""
    return reachability.build_reachability_tree(
        Tables(spark, data_dir).embeddings(), DEFAULT_CLUSTERING.neighbor_rank
    )


def approx_reachability_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning tree with exact edge weights and a total weight within 2% of the minimum."""
    embeddings = Tables(spark, data_dir).embeddings()
    return reachability.build_reachability_tree(
        embeddings, DEFAULT_CLUSTERING.neighbor_rank, TREE_SLACK
    )
