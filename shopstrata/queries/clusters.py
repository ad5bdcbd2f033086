"""Queries for clustering shops, scoring new shops and evaluating segment stability."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.centroids import fit_kmeans, build_nested_segments
from shopstrata.operators.density.model import (
    DEFAULT_CLUSTERING,
    DensityClustering,
    DensityModel,
)
from shopstrata.operators.mixture import fit_mixture
from shopstrata.plans import clustering, scoring, stability
from shopstrata.plans.feature_store import backfill_snapshots
from shopstrata.plans.features import ACTIVITY_FEATURES, write_features
from shopstrata.plans.folders import ModelFolder, RunFolder
from shopstrata.plans.representation import train_autoencoder
from shopstrata.plans.segmentation import SegmentationRun
from shopstrata.plans.serving import LatentAssignments
from shopstrata.queries.tables import SCORING_FEATURES, TRAINING_FEATURES, Tables
from shopstrata.runtime import new_work_path
from shopstrata.schema import ASSIGNMENT, FEATURES, NOISE, RAW, SHOP_ID

CLUSTER_SIZE_GRID = (25, 50, 100, 200)
DEFAULT_SEGMENT_COUNT = 4
NESTED_LEVELS = (2, 4, 8, 16)
COMPARISON_SEEDS = (42, 43, 44)


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condensed tree with each density cluster's size, stability and whether it is selected as a segment."""
    return DEFAULT_CLUSTERING.fit(
        Tables(spark, data_dir).embeddings()
    ).hierarchy.report()


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    min_cluster_size: int = DEFAULT_CLUSTERING.min_cluster_size,
) -> DataFrame:
    """Fit and save a density clustering model on the embeddings and return each shop's label (-1 for noise)."""
    fit = DensityClustering(min_cluster_size).fit(Tables(spark, data_dir).embeddings())
    fit.model.save(new_work_path(spark, "clusters"))
    return fit.labels


def assign_new_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the scoring embeddings to the saved model's segments, with membership strengths."""
    tables = Tables(spark, data_dir)
    model_path = new_work_path(spark, "clusters")
    DEFAULT_CLUSTERING.fit(tables.embeddings()).model.save(model_path)
    return DensityModel.load(spark, model_path).assign(
        tables.embeddings("scoring_vectors")
    )


def nearest_segment_of_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest segment and the distance to it for each shop labelled as noise."""
    embeddings = Tables(spark, data_dir).embeddings()
    fit = DEFAULT_CLUSTERING.fit(embeddings)
    return fit.nearest_segments(
        embeddings.join(fit.labels.filter(f"cluster = {NOISE}"), SHOP_ID, "left_semi")
    )


def min_cluster_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segment count and noise for each minimum cluster size in the grid."""
    return clustering.sweep_cluster_sizes(
        Tables(spark, data_dir).embeddings(), CLUSTER_SIZE_GRID
    )


def _train_segments(tables: Tables, model_path: str) -> clustering.Segmentation:
    features_path = tables.path(TRAINING_FEATURES)
    return clustering.train_segments(
        tables.spark, features_path, model_path, representation=tables.representation()
    )


def train_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the latent (stored encoder) and baseline clustering models and return the training labels."""
    return _train_segments(
        Tables(spark, data_dir), new_work_path(spark, "model")
    ).labels()


def score_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return predictions for the scoring set, using the models that ``train_segments`` saves."""
    tables = Tables(spark, data_dir)
    model_path = new_work_path(spark, "model")
    _train_segments(tables, model_path)
    result = scoring.score_shops(
        spark, tables.path(SCORING_FEATURES), model_path, new_work_path(spark, "output")
    )
    return result.predictions


def run_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four pipeline jobs on the sales data and return each eligible shop's labels and membership strengths."""
    run = SegmentationRun(
        spark, Tables(spark, data_dir).path("shop_sales"), new_work_path(spark, "run")
    )
    run.run()
    return run.predictions().select(SHOP_ID, *ASSIGNMENT)


def segment_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with added tenure and regularity features and return embeddings, reconstruction errors and segments."""
    run = RunFolder(new_work_path(spark, "run"))
    write_features(
        Tables(spark, data_dir).sales(), run.features, extra=ACTIVITY_FEATURES
    )
    train_autoencoder(spark, run.features, run.models, allow_empty=True)
    model = ModelFolder(run.models).load_representation(spark)
    clustering.train_segments(spark, run.features, run.models, raw_scaler=model.scaler)
    predictions = scoring.score_shops(
        spark, run.features, run.models, run.output
    ).predictions
    embeddings = model.embed_with_error(predictions).selectExpr(
        SHOP_ID, *model.latent_columns(), "mse"
    )
    return embeddings.join(predictions.select(SHOP_ID, *ASSIGNMENT), SHOP_ID)


def backtest_frozen_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year-end snapshot's latent segments on all later snapshots to guide retraining frequency."""
    tables = Tables(spark, data_dir)
    snapshots = backfill_snapshots(tables.sales(), new_work_path(spark, "snapshots"))
    return stability.backtest_frozen_segments(snapshots, tables.representation())


def rescore_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the updated sales against the pre-update segments and return new, dropped and reassigned shops."""
    tables = Tables(spark, data_dir)
    assignments = LatentAssignments(spark, new_work_path(spark, "assignments"))
    assignments.train(tables.sales(), tables.representation())
    return assignments.rescore(tables.sales(), tables.updates())


def learn_latent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and return each shop's embedding, reconstruction error and latent segment."""
    features_path = Tables(spark, data_dir).path(TRAINING_FEATURES)
    return clustering.learn_latent_segments(
        spark, features_path, new_work_path(spark, "model"), names=FEATURES
    )


def approx_raw_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit only the baseline segments, skipping the autoencoder, latent clustering and model persistence.

    The neighbour search is exact: in sparse regions, even small core distance errors change the selected clusters.
    """
    _, fit = clustering.fit_raw_segments(
        Tables(spark, data_dir).training_features(), DEFAULT_CLUSTERING
    )
    return fit.labels.withColumnRenamed("cluster", RAW)


def kmeans_segments(
    spark: SparkSession, data_dir: str, clusters: int = DEFAULT_SEGMENT_COUNT
) -> DataFrame:
    """Fit k-means, save the centroids and return each shop's segment and distance to its centroid."""
    fit = fit_kmeans(Tables(spark, data_dir).embeddings(), clusters)
    fit.centres.save(spark, new_work_path(spark, "centres"))
    return fit.labels()


def mixture_segments(
    spark: SparkSession, data_dir: str, components: int = DEFAULT_SEGMENT_COUNT
) -> DataFrame:
    """Fit and save a Gaussian mixture model and return each shop's membership probability per component."""
    embeddings = Tables(spark, data_dir).embeddings()
    mixture = fit_mixture(embeddings, components)
    mixture.save(spark, new_work_path(spark, "mixture"))
    return mixture.assign(embeddings)


def hierarchical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's label at nested levels of 2, 4, 8 and 16 segments."""
    return build_nested_segments(Tables(spark, data_dir).embeddings(), NESTED_LEVELS)


def recluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latent and baseline segment stability when reclustering the scoring set with the stored encoder."""
    tables = Tables(spark, data_dir)
    return stability.recluster_stability(
        tables.training_features(), tables.scoring_features(), tables.representation()
    )


def retrain_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each latent segment's stability after retraining from scratch on the scoring set."""
    tables = Tables(spark, data_dir)
    return stability.retrain_stability(
        tables.training_features(), tables.scoring_features()
    )


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each latent segment's stability across training seeds."""
    return stability.seed_stability(
        Tables(spark, data_dir).training_features(), COMPARISON_SEEDS
    )
