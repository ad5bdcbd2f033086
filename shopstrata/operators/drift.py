"""Feature drift and per-shop embedding drift between two cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, when

from shopstrata.functions.scalars import quantile_range_or_one
from shopstrata.functions.wide import euclidean_distance, map_vectors
from shopstrata.operators.autoencoder.representation import Representation
from shopstrata.operators.ordering import with_running_totals
from shopstrata.operators.quantiles import (
    build_feature_index,
    unpivot_features,
    interpolate_quantile,
)
from shopstrata.schema import FEATURES, SHOP_ID

NEGLIGIBLE_DISTANCE = 1e-9


def compute_feature_drift(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's median shift, scaled by the training IQR, and its Kolmogorov-Smirnov distance.

    Both metrics are exact and come from a single range-partitioned running count over each feature's distinct values.
    """
    values = unpivot_features(training_df, feature_names).withColumn(
        "trains", lit(True)
    )
    values = values.unionByName(
        unpivot_features(scoring_df, feature_names).withColumn("trains", lit(False))
    )
    value_counts = values.groupBy("place", "value").agg(
        expr("count_if(trains) AS train"), expr("count_if(NOT trains) AS score")
    )

    def compute_quantile(dataset: str, probability: float) -> Column:
        return interpolate_quantile(f"{dataset}_upto", f"{dataset}_total", probability)

    cdf_difference = expr(
        "try_divide(train_upto, train_total) - try_divide(score_upto, score_total)"
    )
    drift_df = (
        with_running_totals(value_counts, ["place"], "value", ["train", "score"])
        .groupBy("place")
        .agg(
            *(
                F.sum(dataset).alias(f"{dataset}_count")
                for dataset in ("train", "score")
            ),
            *(
                compute_quantile(dataset, 0.5).alias(f"{dataset}_median")
                for dataset in ("train", "score")
            ),
            quantile_range_or_one(
                compute_quantile("train", 0.25), compute_quantile("train", 0.75)
            ).alias("spread"),
            F.max(F.abs(cdf_difference)).alias("ks_distance"),
        )
    )
    return (
        build_feature_index(training_df.sparkSession, feature_names)
        .join(broadcast(drift_df), "place", "left")
        .selectExpr(
            "feature",
            "coalesce(train_count, 0) AS train_count",
            "coalesce(score_count, 0) AS score_count",
            "train_median",
            "score_median",
            "(score_median - train_median) / spread AS median_shift",
            "ks_distance",
        )
    )


def compute_embedding_drift(
    before_df: DataFrame, after_df: DataFrame, representation: Representation
) -> DataFrame:
    """Compute the distance moved in scaled feature space and in latent space for each shop usable in both cycles."""
    scaler = representation.scaler
    network = representation.network

    def compute_distance(space: str, dimensions: int) -> Column:
        distance = euclidean_distance(f"{space}_before", f"{space}_after", dimensions)
        return (
            when(distance < NEGLIGIBLE_DISTANCE, 0.0)
            .otherwise(distance)
            .alias(f"{space}_distance")
        )

    # Force a sort-merge join: Spark estimates an array's size as a single element, so it would otherwise underestimate
    # a whole cycle and broadcast it.
    return (
        scaler.vectors(before_df)
        .withColumnRenamed("vector", "feature_before")
        .join(
            scaler.vectors(after_df)
            .withColumnRenamed("vector", "feature_after")
            .hint("merge"),
            SHOP_ID,
        )
        .withColumn("latent_before", map_vectors(network.encode, "feature_before"))
        .withColumn("latent_after", map_vectors(network.encode, "feature_after"))
        .select(
            SHOP_ID,
            compute_distance("feature", network.inputs),
            compute_distance("latent", network.latent_size),
        )
    )
