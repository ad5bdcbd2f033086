"""Queries for autoencoder training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstrata.operators import drift
from shopstrata.operators.autoencoder import training
from shopstrata.operators.quality import filter_valid_shops
from shopstrata.plans import representation
from shopstrata.queries.tables import SCORING_FEATURES, TRAINING_FEATURES, Tables
from shopstrata.runtime import new_work_path
from shopstrata.schema import FEATURES, SHOP_ID

LATENT_SIZE_GRID = (2, 5, 10, 13)
OUTLIER_COUNT = 100


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid shops in ID order: the first 65% for training and the rest for validation."""
    return training.train_validation_split(
        filter_valid_shops(Tables(spark, data_dir).training_features()).select(SHOP_ID)
    ).shops


def train_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler and autoencoder and return the training history."""
    features_path = Tables(spark, data_dir).path(TRAINING_FEATURES)
    model_path = new_work_path(spark, "model")
    run = representation.train_autoencoder(
        spark, features_path, model_path, names=FEATURES, allow_empty=True
    )
    return run.history(spark)


def warm_start_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune on the scoring set and return the validation history, where epoch 0 is the stored model."""
    tables = Tables(spark, data_dir)
    run = representation.warm_start_autoencoder(
        spark,
        tables.path(SCORING_FEATURES),
        tables.representation(),
        new_work_path(spark, "model"),
    )
    start_val_loss = lit(run.epochs[0].val_loss).alias("start_val_loss")
    return run.history(spark).select(
        "epoch", start_val_loss, "val_loss", "val_mae", "is_best"
    )


def latent_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best validation loss for each latent size in the grid."""
    features_path = Tables(spark, data_dir).path(TRAINING_FEATURES)
    models_path = new_work_path(spark, "models")
    return representation.sweep_latent_sizes(
        spark, features_path, models_path, LATENT_SIZE_GRID, names=FEATURES
    )


def encode_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid shop's embedding with the stored scaler and encoder."""
    tables = Tables(spark, data_dir)
    model = tables.representation()
    return model.embed(tables.training_features()).selectExpr(
        SHOP_ID, *model.latent_columns()
    )


def reconstruct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the scoring features with the stored autoencoder and return the denoised values in scaled units."""
    tables = Tables(spark, data_dir)
    return tables.representation().reconstruct(tables.scoring_features())


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature reconstruction error on the training and scoring sets to detect a stale autoencoder."""
    tables = Tables(spark, data_dir)
    model = tables.representation()
    training_errors, scoring_errors = (
        model.error_report(tables.read(source)).select(lit(source).alias("source"), "*")
        for source in (TRAINING_FEATURES, SCORING_FEATURES)
    )
    return training_errors.unionByName(scoring_errors)


def reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops in the scoring set with the highest reconstruction error."""
    tables = Tables(spark, data_dir)
    return tables.representation().outliers(tables.scoring_features(), OUTLIER_COUNT)


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each shop's training and scoring embeddings, using the frozen encoder."""
    tables = Tables(spark, data_dir)
    return drift.compute_embedding_drift(
        tables.training_features(), tables.scoring_features(), tables.representation()
    )
