"""Queries for building, refreshing, validating and scaling shop features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstrata.operators import drift
from shopstrata.operators.features import build_features
from shopstrata.operators.quality import (
    find_invalid_feature_values,
    filter_invalid_shops,
)
from shopstrata.operators.sales import SalesColumns
from shopstrata.operators.scaling import compute_scaler_statistics
from shopstrata.plans import feature_store, features
from shopstrata.queries.tables import SCORING_FEATURES, TRAINING_FEATURES, Tables
from shopstrata.runtime import new_work_path
from shopstrata.schema import ENTROPY, GROWTH, SEASONALITY, SHOP_ID, VARIATION
from shopstrata.sources.tables import read_parquet, write_parquet

KNOWLEDGE_CUTOFF = datetime(2025, 3, 1)

ORDER_LINE_COLUMNS = SalesColumns(
    shop="o_custkey", product="l_partkey", date="l_shipdate", quantity="l_quantity"
)
ORDER_KEYS = ("l_orderkey", "o_orderkey")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 29 seasonality, variation, entropy and growth features for each eligible shop."""
    sales_path = Tables(spark, data_dir).path("shop_sales")
    return features.prepare_features(
        spark, sales_path, new_work_path(spark, "features")
    ).features


def prepare_features_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature file from dated order lines, treating each customer as a shop."""
    tables = Tables(spark, data_dir)
    lines_path = tables.path("lineitem")
    orders_path = tables.path("orders")
    return features.prepare_features_from_orders(
        spark,
        lines_path,
        orders_path,
        new_work_path(spark, "features"),
        ORDER_LINE_COLUMNS,
        ORDER_KEYS,
    ).features


def build_features_all_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 29 features for every shop, regardless of eligibility."""
    return build_features(Tables(spark, data_dir).sales())


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's mean sales quantity and distinct product count per calendar month."""
    return build_features(Tables(spark, data_dir).sales(), SEASONALITY)


def sales_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of each shop's monthly sales quantity and distinct product count."""
    return build_features(Tables(spark, data_dir).sales(), VARIATION)


def sales_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each shop's monthly sales distribution."""
    return build_features(Tables(spark, data_dir).sales(), ENTROPY)


def median_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's median year-over-year growth in sales quantity and product assortment."""
    return build_features(Tables(spark, data_dir).sales(), GROWTH)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store, apply the sales updates and return the resulting inserts, updates and deletes."""
    tables = Tables(spark, data_dir)
    store = feature_store.FeatureStore(spark, new_work_path(spark, "features"))
    sales = tables.sales()
    store.rebuild(sales)
    return store.apply_updates(sales, tables.updates())


def backfill_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill year-end snapshots of the feature table."""
    return feature_store.backfill_snapshots(
        Tables(spark, data_dir).sales(), new_work_path(spark, "snapshots")
    )


def features_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = KNOWLEDGE_CUTOFF
) -> DataFrame:
    """Return a point-in-time feature snapshot that includes only updates received before ``cutoff``."""
    tables = Tables(spark, data_dir)
    return feature_store.snapshot_as_known_at(
        tables.sales(), tables.updates(), cutoff, new_work_path(spark, "snapshots")
    )


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid model inputs in the training and scoring feature files and quarantine the affected shops."""
    tables = Tables(spark, data_dir)
    feature_names = tables.scaler().features
    schema = {SHOP_ID: "bigint", **dict.fromkeys(feature_names, "double")}
    training, scoring = (
        read_parquet(spark, tables.path(source), schema).select(
            lit(source).alias("source"), "*"
        )
        for source in (TRAINING_FEATURES, SCORING_FEATURES)
    )
    invalid_shops = write_parquet(
        filter_invalid_shops(training.unionByName(scoring), feature_names),
        new_work_path(spark, "quarantine"),
    )
    return find_invalid_feature_values(invalid_shops, feature_names)


def _fit_and_save_scaler(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    statistics = compute_scaler_statistics(
        Tables(spark, data_dir).training_features(), exact=exact
    )
    return write_parquet(statistics.coalesce(1), new_work_path(spark, "scaler"))


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a robust scaler using each feature's exact median and interquartile range."""
    return _fit_and_save_scaler(spark, data_dir, exact=True).drop("q1", "q3")


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a robust scaler using single-pass approximate quartiles with bounded rank error."""
    return _fit_and_save_scaler(spark, data_dir, exact=False).drop("feature_no")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored scaler to the scoring features."""
    tables = Tables(spark, data_dir)
    return tables.scaler().transform(tables.scoring_features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring sets."""
    tables = Tables(spark, data_dir)
    return drift.compute_feature_drift(
        tables.training_features(), tables.scoring_features()
    )
