"""A fitted scaler and the autoencoder trained on its output, applied to feature tables without a shuffle."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
)

from shopstrata.functions.wide import map_vectors, name_at, vector_element_exprs
from shopstrata.operators.autoencoder.network import Network, check_latent_size
from shopstrata.operators.autoencoder.training import (
    DEFAULT_TRAINING,
    NoUsableShopsError,
    TrainingRun,
    TrainingSettings,
    training_set,
)
from shopstrata.operators.scaling import RobustScaler
from shopstrata.runtime import run_concurrently
from shopstrata.schema import SHOP_ID, feature_names


@dataclass(frozen=True)
class Representation:
    """A scaler and autoencoder pair. Methods take a feature table and skip shops with a null or non-finite feature."""

    scaler: RobustScaler
    network: Network

    def __post_init__(self) -> None:
        if len(self.scaler.features) != self.network.inputs:
            raise ValueError(
                f"the scaler has {len(self.scaler.features)} features, the network {self.network.inputs}"
            )

    @classmethod
    def learn(
        cls,
        features: DataFrame,
        settings: TrainingSettings = DEFAULT_TRAINING,
        allow_empty: bool = False,
    ) -> tuple[Self, TrainingRun]:
        """Fit the scaler on every column except the id, then train a network from scratch on the scaled features.

        If there are no usable shops, raise ``NoUsableShopsError``, or keep the initial weights with ``allow_empty``.
        """
        feature_cols = feature_names(features)
        check_latent_size(len(feature_cols), settings.latent_size)
        scaler = RobustScaler.fit(features, feature_cols)
        try:
            with training_set(scaler.vectors(features), settings) as dataset:
                run = dataset.fit(len(feature_cols), settings)
        except NoUsableShopsError:
            if not allow_empty:
                raise
            run = TrainingRun(
                Network.fresh(len(feature_cols), settings.latent_size, settings.seed),
                None,
                [],
                0,
            )
        return cls(scaler, run.network), run

    @classmethod
    def load(cls, spark: SparkSession, scaler_path: str, network_path: str) -> Self:
        scaler, network = run_concurrently(
            spark,
            lambda: RobustScaler.load(spark, scaler_path),
            lambda: Network.load(spark, network_path),
        )
        return cls(scaler, network)

    def save(self, spark: SparkSession, scaler_path: str, network_path: str) -> None:
        run_concurrently(
            spark,
            lambda: self.scaler.save(spark, scaler_path),
            lambda: self.network.save(spark, network_path),
        )

    def embed(self, features: DataFrame) -> DataFrame:
        """Return each ``shop_id`` with its embedding as ``vector``."""
        return self.scaler.vectors(features).withColumn(
            "vector", map_vectors(self.network.encode, "vector")
        )

    def latent_columns(self, vector_col: str = "vector") -> list[str]:
        """Return SQL expressions that expand an embedding into the columns ``z1, z2, ...``."""
        return vector_element_exprs(
            vector_col, [f"z{i}" for i in range(1, self.network.latent_size + 1)]
        )

    def embed_with_error(self, features: DataFrame) -> DataFrame:
        """Return each ``shop_id`` with its embedding as ``vector`` and its reconstruction error as ``mse``."""
        errors = self._with_errors(features)
        return errors.select(
            SHOP_ID,
            map_vectors(self.network.encode, "vector").alias("vector"),
            self._mse(),
        )

    def reconstruct(self, features: DataFrame) -> DataFrame:
        """Return each shop's reconstructed features, in scaled units."""
        decoded = self.scaler.vectors(features).withColumn(
            "vector", map_vectors(self.network.reconstruct, "vector")
        )
        return decoded.selectExpr(
            SHOP_ID, *vector_element_exprs("vector", self.scaler.features)
        )

    def _with_errors(self, features: DataFrame) -> DataFrame:
        return self.scaler.vectors(features).withColumn(
            "errors", map_vectors(self.network.errors, "vector")
        )

    def _mse(self) -> Column:
        sum_of_squares = " + ".join(
            f"errors[{i}] * errors[{i}]" for i in range(self.network.inputs)
        )
        return expr(f"({sum_of_squares}) / {self.network.inputs} AS mse")

    def error_report(self, features: DataFrame) -> DataFrame:
        """Return ``feature, shops, mse, mae`` for each feature, plus an overall row labelled ``all``."""
        return (
            self._with_errors(features)
            .select(posexplode("errors").alias("place", "error"))
            .groupBy("place")
            .agg(
                count("*").alias("shops"),
                expr("avg(error * error) AS mse"),
                avg(F.abs("error")).alias("mae"),
            )
            .rollup("place")
            .agg(
                F.max("shops").alias("shops"),
                avg("mse").alias("mse"),
                avg("mae").alias("mae"),
            )
            .select(
                coalesce(self._name_at("place"), lit("all")).alias("feature"),
                "shops",
                "mse",
                "mae",
            )
        )

    def outliers(self, features: DataFrame, top_n: int) -> DataFrame:
        """Return the ``top_n`` shops by reconstruction error, each with its worst feature and that feature's error."""
        sort_keys = (desc("mse"), SHOP_ID)
        abs_errors = "transform(errors, error -> abs(error))"
        return (
            self._with_errors(features)
            .select(SHOP_ID, "errors", self._mse())
            .orderBy(*sort_keys)
            .limit(top_n)
            .withColumn(
                "place",
                expr(f"int(array_position({abs_errors}, array_max({abs_errors})) - 1)"),
            )
            .select(
                SHOP_ID,
                row_number().over(Window.orderBy(*sort_keys)).alias("error_rank"),
                "mse",
                self._name_at("place").alias("worst_feature"),
                expr("errors[place] AS worst_error"),
            )
        )

    def _name_at(self, index_col: str) -> Column:
        return name_at(self.scaler.features, col(index_col))
