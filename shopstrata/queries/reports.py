"""Reports on published segments: sizes, profiles, sales and changes between runs."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import history, profiles, purchases, segments
from shopstrata.plans import serving
from shopstrata.queries.tables import Tables
from shopstrata.runtime import checkpoint, new_work_path
from shopstrata.schema import ASSIGNMENT, LATENT, SHOP_ID, STRATEGIES
from shopstrata.sources.tables import write_csv

STRENGTH_BINS = 10
SIGNATURE_FEATURE_COUNT = 5
EXEMPLAR_COUNT = 10
TOP_PRODUCT_COUNT = 20

_RUN_KEYS = ["run_date"]


def _load_labelled_features(
    spark: SparkSession, data_dir: str, *strategies: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.scoring_features().join(
        history.get_latest_run(tables.history(), *strategies), SHOP_ID
    )


def upsert_current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the serving table and return each shop's latest assignment."""
    serving_table = serving.CurrentSegments(spark, new_work_path(spark, "segments"))
    serving_table.load_history(Tables(spark, data_dir).history())
    return serving_table.read()


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each shop's features with its labels and membership strengths from the latest run."""
    tables = Tables(spark, data_dir)
    return serving.publish_predictions(
        tables.scoring_features(), tables.history(), new_work_path(spark, "predictions")
    )


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV of each segment's size and per-feature mean, median and standard deviation for the latest run."""
    labelled_features = checkpoint(
        _load_labelled_features(spark, data_dir, *STRATEGIES)
    )
    return write_csv(
        profiles.insights(labelled_features), new_work_path(spark, "insights")
    )


def approx_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each current segment's features in a single pass, using approximate medians with bounded rank error."""
    return profiles.approx_profile(
        _load_labelled_features(spark, data_dir, *STRATEGIES)
    )


def segment_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive features of each current latent segment."""
    return profiles.signatures(
        checkpoint(_load_labelled_features(spark, data_dir, LATENT)),
        SIGNATURE_FEATURE_COUNT,
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cluster count, noise ratio and cluster size distribution per strategy and run."""
    assignments = history.deduplicate_history(
        Tables(spark, data_dir).history(), *STRATEGIES
    )
    return segments.strategy_summary(
        segments.cluster_sizes(assignments, _RUN_KEYS), _RUN_KEYS
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's label, size, share of shops and mean and median membership strength per run."""
    return segments.segment_sizes(
        history.deduplicate_history(Tables(spark, data_dir).history(), *ASSIGNMENT),
        _RUN_KEYS,
    )


def strategy_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate latent and baseline segments for each run."""
    return segments.strategy_crosstab(
        history.deduplicate_history(Tables(spark, data_dir).history(), *STRATEGIES),
        _RUN_KEYS,
    )


def strength_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of membership strength for each current segment."""
    assignments = history.get_latest_run(Tables(spark, data_dir).history(), *ASSIGNMENT)
    return segments.strength_histogram(assignments, STRENGTH_BINS)


def segment_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shops with the highest membership strength in each current segment."""
    return segments.exemplars(
        history.get_latest_run(Tables(spark, data_dir).history(), *ASSIGNMENT),
        EXEMPLAR_COUNT,
    )


def segment_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales quantity, active shops and mean distinct product count for each current latent segment."""
    tables = Tables(spark, data_dir)
    return purchases.compute_sales_trend(
        tables.sales(), history.get_latest_run(tables.history(), LATENT)
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty products by sales quantity for each current latent segment."""
    tables = Tables(spark, data_dir)
    return purchases.get_top_products(
        tables.sales(),
        history.get_latest_run(tables.history(), LATENT),
        TOP_PRODUCT_COUNT,
    )


def segment_product_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products each shop has never bought from its current latent segment's top twenty."""
    tables = Tables(spark, data_dir)
    return purchases.find_product_gaps(
        tables.sales(),
        history.get_latest_run(tables.history(), LATENT),
        TOP_PRODUCT_COUNT,
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive runs, including new and dropped shops."""
    return history.compute_migration(Tables(spark, data_dir).history())


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each strategy's cluster stability between consecutive runs, independent of cluster numbering."""
    return history.stability(Tables(spark, data_dir).history())


def match_clusters_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster to the most similar one in the previous run, to track clusters across retraining."""
    return history.find_predecessors(Tables(spark, data_dir).history())


def segment_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals of each shop's latent segment membership for point-in-time lookups."""
    return history.build_membership_intervals(Tables(spark, data_dir).history())
