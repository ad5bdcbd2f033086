"""Streaming jobs that score incoming shop features and update segment sizes from incoming assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shopstrata.operators.joins import build_key_filter
from shopstrata.operators.quality import filter_invalid_shops
from shopstrata.plans.scoring import LatentScorer
from shopstrata.runtime import checkpoint, run_concurrently
from shopstrata.schema import (
    LATENT,
    SHOP_ID,
    features_schema,
    history_schema,
    strength_column,
)
from shopstrata.sources.keyed_table import KeyedTable
from shopstrata.streaming.jobs import Sink, StreamJob

STRENGTH = strength_column(LATENT)

# Strengths are added and later subtracted. Decimals cancel exactly, so rounding errors do not accumulate over time.
_EXACT_DECIMAL_TYPE = "decimal(38,24)"


class LiveScoring(StreamJob):
    """Scores each incoming feature row with a frozen model and appends its latent label and strength."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, id_type: str = "bigint"
    ):
        super().__init__(spark, folder, features_schema(id_type))
        self.scorer = LatentScorer.load(spark, model_path)
        schema = {SHOP_ID: id_type, LATENT: "int", STRENGTH: "double"}
        self.predictions = KeyedTable(spark, f"{folder}/predictions", schema, [SHOP_ID])
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", features_schema(id_type), [SHOP_ID]
        )

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"features": Sink(stream, self._score)}

    def _score(self, features: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.predictions.append(
                self.scorer.assign(features).toDF(*self.predictions.schema), batch_id
            ),
            lambda: self.quarantine.append(filter_invalid_shops(features), batch_id),
        )


class LiveSegmentSizes(StreamJob):
    """Counts each shop under the model version and latent label of its latest run.

    Counts are updated incrementally: a batch adds reassigned shops to their new segments and subtracts them from their
    old ones.
    """

    SEGMENT = ("model_version", LATENT)

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        super().__init__(spark, folder, history_schema(id_type))
        segment_schema = {"model_version": "string", LATENT: "int"}
        members_schema = {
            SHOP_ID: id_type,
            "run_date": "date",
            **segment_schema,
            STRENGTH: "double",
        }
        counts_schema = {
            **segment_schema,
            "shops": "bigint",
            "strength": _EXACT_DECIMAL_TYPE,
        }
        self.members = KeyedTable(spark, f"{folder}/members", members_schema, [SHOP_ID])
        self.counts = KeyedTable(spark, f"{folder}/counts", counts_schema, self.SEGMENT)

    def sizes(self) -> DataFrame:
        """Return ``shops`` and ``mean_strength`` for each non-empty segment."""
        return self.counts.read().selectExpr(
            *self.SEGMENT, "shops", "double(strength) / shops AS mean_strength"
        )

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"assignments": Sink(stream.select(*self.members.schema), self._move)}

    def _move(self, assignments: DataFrame, batch_id: int) -> None:
        membership = struct("run_date", *self.SEGMENT, STRENGTH)
        incoming = assignments.groupBy(SHOP_ID).agg(F.max(membership).alias("new"))
        stored = self.members.read(build_key_filter(incoming.select(SHOP_ID))).select(
            SHOP_ID, membership.alias("old")
        )
        changes = checkpoint(
            stored.join(incoming, SHOP_ID, "right").filter(
                "old IS NULL OR new.run_date > old.run_date"
            )
        )

        def build_deltas(side: str, sign: int) -> DataFrame:
            delta_exprs = (
                f"{sign}L AS shops",
                f"cast({sign} * {STRENGTH} AS {_EXACT_DECIMAL_TYPE}) AS strength",
            )
            return (
                changes.filter(f"{side} IS NOT NULL")
                .select(f"{side}.*")
                .selectExpr(*self.SEGMENT, *delta_exprs)
            )

        # Commit the counts first. If the batch is then replayed, they are skipped and only the members are written.
        combined = (
            self.counts.read()
            .unionByName(build_deltas("new", 1))
            .unionByName(build_deltas("old", -1))
        )
        totals = combined.groupBy(*self.SEGMENT).agg(
            F.sum("shops").alias("shops"), F.sum("strength").alias("strength")
        )
        self.counts.replace(totals.filter("shops > 0"), batch_id)
        self.members.upsert(changes.select(SHOP_ID, "new.*"))
