"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.autoencoder.representation import Representation
from shopstrata.operators.quality import select_valid_vectors
from shopstrata.operators.scaling import RobustScaler
from shopstrata.schema import (
    SHOP_ID,
    features_schema,
    history_schema,
    sales_schema,
    updates_schema,
)
from shopstrata.sources.exports import LINES_SCHEMA
from shopstrata.sources.tables import read_parquet

EMBEDDING_SIZE = 5

TRAINING_FEATURES = "shop_features"
SCORING_FEATURES = "scoring_features"

_EMBEDDING_SCHEMA = {SHOP_ID: "bigint", "embedding": "array<double>"}
_SCHEMAS = {
    "shop_sales": sales_schema(),
    "sales_updates": updates_schema(),
    "sales_export_lines": LINES_SCHEMA,
    TRAINING_FEATURES: features_schema(),
    SCORING_FEATURES: features_schema(),
    "shop_vectors": _EMBEDDING_SCHEMA,
    "scoring_vectors": _EMBEDDING_SCHEMA,
    "segment_history": history_schema(),
}


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), _SCHEMAS[name])

    def sales(self) -> DataFrame:
        return self.read("shop_sales")

    def updates(self) -> DataFrame:
        return self.read("sales_updates")

    def training_features(self) -> DataFrame:
        return self.read(TRAINING_FEATURES)

    def scoring_features(self) -> DataFrame:
        return self.read(SCORING_FEATURES)

    def history(self) -> DataFrame:
        return self.read("segment_history")

    def embeddings(self, name: str = "shop_vectors") -> DataFrame:
        """Return ``shop_id, vector`` for shops with a valid embedding."""
        return select_valid_vectors(self.read(name), "embedding", EMBEDDING_SIZE)

    def scaler(self) -> RobustScaler:
        return RobustScaler.load(self.spark, self.path("stored_scaler"))

    def representation(self) -> Representation:
        return Representation.load(
            self.spark, self.path("stored_scaler"), self.path("stored_network")
        )
