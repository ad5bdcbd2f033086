"""Serving tables that expose shop segment assignments to downstream systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lit, size

from shopstrata.functions.wide import finite_or_null_exprs
from shopstrata.operators.autoencoder.representation import Representation
from shopstrata.operators.density.model import DEFAULT_CLUSTERING, DensityClustering
from shopstrata.operators.eligibility import DEFAULT_RULE, EligibilityRule
from shopstrata.operators.history import get_latest_run, collect_run_dates
from shopstrata.plans.feature_store import FeatureStore
from shopstrata.plans.folders import ModelFolder
from shopstrata.plans.scoring import LatentScorer
from shopstrata.runtime import checkpoint, run_concurrently, new_work_path
from shopstrata.schema import ASSIGNMENT, FEATURES, SHOP_ID, history_schema
from shopstrata.sources.keyed_table import KeyedTable
from shopstrata.sources.tables import write_csv


def publish_predictions(
    features: DataFrame, history: DataFrame, predictions_path: str
) -> DataFrame:
    """Overwrite the predictions file with each shop's finite features and its assignment in the latest run, if any."""
    shops = features.selectExpr(SHOP_ID, *finite_or_null_exprs(FEATURES))
    return write_csv(
        shops.join(get_latest_run(history, *ASSIGNMENT), SHOP_ID, "left"),
        predictions_path,
    )


class CurrentSegments:
    """The latest assignment per shop. Run dates are also stored, so loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint"):
        self._columns = list(history_schema(id_type))
        self.table = KeyedTable(
            spark,
            path,
            {**history_schema(id_type), "run_dates": "array<date>"},
            [SHOP_ID],
        )

    def load_history(self, history: DataFrame) -> None:
        """Backfill all runs, one commit per run. The history is scanned only once, to partition it by run date."""
        staging_path = new_work_path(history.sparkSession, "runs")
        history.write.partitionBy("run_date").parquet(staging_path)
        partitioned_history = history.sparkSession.read.schema(history.schema).parquet(
            staging_path
        )
        for run_date in collect_run_dates(partitioned_history):
            self.load(partitioned_history, run_date)

    def load(self, history: DataFrame, run_date: date) -> None:
        """Upsert one run of the history. A run covers nearly all shops, so the result is stored as a new snapshot."""
        assignment_expr = f"struct({', '.join(self._columns[1:])})"
        run_df = history.filter(col("run_date") == run_date).dropDuplicates([SHOP_ID])
        existing_df = self.table.read().selectExpr(
            SHOP_ID, f"{assignment_expr} AS old", "run_dates"
        )
        merged_df = existing_df.join(
            run_df.selectExpr(SHOP_ID, f"{assignment_expr} AS new"), SHOP_ID, "full"
        ).selectExpr(
            SHOP_ID,
            "if(old IS NULL OR new.run_date > old.run_date, new, old) AS latest",
            "if(new IS NULL, run_dates, array_union(coalesce(run_dates, array()), array(new.run_date))) AS run_dates",
        )
        self.table.replace(
            merged_df.selectExpr(
                SHOP_ID, "latest.*", "sort_array(run_dates) AS run_dates"
            )
        )

    def read(self) -> DataFrame:
        shops = self.table.read()
        return shops.select(
            *self._columns,
            array_min("run_dates").alias("first_run_date"),
            size("run_dates").cast("bigint").alias("runs"),
            (col("run_date") == shops.select(F.max("run_date")).scalar()).alias(
                "in_latest_run"
            ),
        )


class LatentAssignments:
    """Cluster assignments from a frozen latent model, rescored periodically as new months and new shops arrive."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: EligibilityRule = DEFAULT_RULE,
        id_type: str = "bigint",
    ):
        self.spark = spark
        self.model = ModelFolder(f"{path}/model")
        self.features = FeatureStore(spark, f"{path}/features", rule, id_type)
        schema = {SHOP_ID: id_type, "cluster": "int", "strength": "double"}
        self.table = KeyedTable(spark, f"{path}/assignments", schema, [SHOP_ID])

    def train(
        self,
        sales: DataFrame,
        representation: Representation,
        clustering: DensityClustering = DEFAULT_CLUSTERING,
    ) -> None:
        """Cluster the eligible shops, save the model and store their labels. ``strength`` is null until rescoring."""
        self.features.rebuild(sales)
        fit_result = clustering.fit(representation.embed(self.features.table.read()))
        run_concurrently(
            self.spark,
            lambda: self.model.save_representation(self.spark, representation),
            lambda: fit_result.model.save(self.model.latent_clusters),
            lambda: self.table.replace(
                fit_result.labels.withColumn("strength", lit(None).cast("double"))
            ),
        )

    def rescore(self, sales: DataFrame, updates: DataFrame) -> DataFrame:
        """Rebuild updated shops' features, score with the saved model, upsert changes and return cluster transitions.

        ``status`` is ``new`` or ``dropped`` for a shop that gained or lost eligibility, otherwise ``same`` or ``moved``.
        """
        _, scorer = run_concurrently(
            self.spark,
            lambda: self.features.apply_updates(sales, updates),
            lambda: LatentScorer.load(self.spark, self.model.root),
        )
        new_assignments = scorer.assign(self.features.table.read())
        old_assignments = self.table.read().toDF(SHOP_ID, "old_cluster", "old_strength")
        status_expr = """CASE WHEN old_cluster IS NULL THEN 'new' WHEN cluster IS NULL THEN 'dropped'
            WHEN cluster = old_cluster THEN 'same' ELSE 'moved' END"""
        transitions = checkpoint(
            old_assignments.join(new_assignments, SHOP_ID, "full").withColumn(
                "status", expr(status_expr)
            )
        )
        changed_df = transitions.filter(
            "status != 'dropped' AND NOT (status = 'same' AND strength <=> old_strength)"
        )
        self.table.upsert(changed_df, removed=transitions.filter("status = 'dropped'"))
        return transitions.selectExpr(
            SHOP_ID,
            "old_cluster",
            "cluster AS new_cluster",
            "strength AS new_strength",
            "status",
        )
