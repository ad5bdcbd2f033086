"""``pyspark.ml`` wrappers for the models, so that they can be composed, tuned and persisted in a ``Pipeline``.

Stages pass DataFrames keyed by ``shop_id``: sales -> features -> ``vector`` -> ``cluster``.
Like the jobs, they filter out shops that are ineligible or have a null or non-finite feature.
"""

from collections.abc import Callable
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shopstrata.functions.wide import map_vectors
from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.autoencoder.training import (
    DEFAULT_TRAINING,
    TrainingSettings,
    training_set,
)
from shopstrata.operators.density.model import (
    DEFAULT_CLUSTERING,
    DensityClustering,
    DensityModel,
)
from shopstrata.operators.eligibility import DEFAULT_RULE, EligibilityRule
from shopstrata.operators.features import build_eligible_features
from shopstrata.operators.scaling import RobustScaler
from shopstrata.schema import feature_names


def _make_param(
    name: str, doc: str, converter: Callable = TypeConverters.toInt
) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose param names match the fields of one of the library's settings classes."""

    defaults: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            **{param.name: self.defaults[param.name] for param in self.params}
        )
        self._set(**params)

    def _settings(self) -> dict[str, Any]:
        return {param.name: self.getOrDefault(param) for param in self.params}


class _FittedModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_fitted(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _FittedModelReader(DefaultParamsReader):
    def load(self, path: str) -> "_FittedModel":
        model = super().load(path)
        model.fitted = self.cls.fitted_type.load(self.sparkSession, f"{path}/data")
        return model


class _FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Wraps one of the library's models as ``fitted``, and persists it in the format that the jobs use."""

    fitted_type: type

    def __init__(self, fitted: Any = None):
        super().__init__()
        self.fitted = fitted

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    def write(self) -> DefaultParamsWriter:
        return _FittedModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _FittedModelReader(cls)


class ShopFeatures(Transformer, _Stage):
    """Computes the 29 features of each eligible shop from its sales."""

    defaults = vars(DEFAULT_RULE)
    min_tenure_years = _make_param(
        "min_tenure_years", "fewest active months, in twelves", TypeConverters.toFloat
    )
    min_avg_active_months = _make_param(
        "min_avg_active_months", "fewest active months per year", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_eligible_features(dataset, EligibilityRule(**self._settings()))


class QuartileScalerModel(_FittedModel):
    """Scales the feature columns and assembles them into ``vector``."""

    fitted_type = RobustScaler

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.vectors(dataset)


class QuartileScaler(Estimator, _Stage):
    """Fits the median and interquartile range of every column except ``shop_id``."""

    defaults = {"exact": True}
    exact = _make_param(
        "exact",
        "whether to spend a second pass on exact quartiles",
        TypeConverters.toBoolean,
    )

    def _fit(self, dataset: DataFrame) -> QuartileScalerModel:
        return QuartileScalerModel(
            RobustScaler.fit(dataset, feature_names(dataset), **self._settings())
        )


class AutoencoderModel(_FittedModel):
    """Replaces the scaled ``vector`` with its embedding."""

    fitted_type = Network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("vector", map_vectors(self.fitted.encode, "vector"))


class Autoencoder(Estimator, _Stage):
    """Trains a network to reconstruct the ``vector`` through a bottleneck."""

    defaults = vars(DEFAULT_TRAINING)
    latent_size = _make_param("latent_size", "length of the embedding")
    seed = _make_param("seed", "seed of the starting weights and the shuffles")
    max_epochs = _make_param("max_epochs", "most passes over the training shops")
    patience = _make_param(
        "patience", "epochs without a new lowest validation loss that end training"
    )
    batch_size = _make_param("batch_size", "shops per step")
    learning_rate = _make_param(
        "learning_rate", "step size of Adam", TypeConverters.toFloat
    )
    validation_percent = _make_param(
        "validation_percent",
        "share of the shops, those with the greatest ids, that validate",
    )
    shards = _make_param(
        "shards",
        "parts of the training shops that learn side by side; 0 chooses by their number",
    )
    pace = _make_param(
        "pace", "how many ordinary steps each step of a shard stands for"
    )

    def _fit(self, dataset: DataFrame) -> AutoencoderModel:
        settings = TrainingSettings(**self._settings())
        with training_set(dataset, settings) as training_data:
            return AutoencoderModel(
                training_data.fit(
                    dataset.select(size("vector")).first()[0], settings
                ).network
            )


class DensitySegmentsModel(_FittedModel):
    """Assigns each vector a ``cluster`` (-1 for noise) and a membership ``strength``."""

    fitted_type = DensityModel

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.assign(dataset)


class DensitySegments(Estimator, _Stage):
    """Fits HDBSCAN to the ``vector`` column."""

    defaults = vars(DEFAULT_CLUSTERING)
    min_cluster_size = _make_param("min_cluster_size", "fewest shops in a segment")
    min_samples = _make_param(
        "min_samples",
        "rank of the neighbour that measures density, if not the cluster size",
    )
    slack = _make_param(
        "slack", "relative error allowed in core distances", TypeConverters.toFloat
    )

    def _fit(self, dataset: DataFrame) -> DensitySegmentsModel:
        return DensitySegmentsModel(
            DensityClustering(**self._settings()).fit(dataset).model
        )
