"""Distributed training with local updates and model averaging (local SGD; Stich, 2019).

In every epoch, each shard trains on its own shuffled batches from the same weights, and the results are averaged. This
takes one Spark job per epoch instead of one per batch. Shard assignment depends only on the shops, not on the cluster
or on row order, so runs are reproducible.

Every shard uses the configured learning rate, regardless of table size.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shopstrata.operators.autoencoder.descent import Learner
from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.ordering import with_position
from shopstrata.operators.shards import SHARD_ROWS, Shards, sharded
from shopstrata.runtime import create_small_dataframe
from shopstrata.schema import SHOP_ID, Schema

VALIDATION_BATCH_ROWS = 1 << 11

HISTORY_SCHEMA: Schema = {
    "epoch": "int",
    "loss": "double",
    "mae": "double",
    "val_loss": "double",
    "val_mae": "double",
    "is_best": "boolean",
}


class NoUsableShopsError(ValueError):
    """Raised when there are no usable shops to train on."""


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training stops after ``max_epochs``, or ``patience`` epochs without a new best validation loss.

    ``shards`` is the number of training shards; 0 uses half the square root of the batch count, or more if needed to
    fit in memory. Because of averaging, more shards mean less progress per epoch. A ``pace`` above 1 compensates for
    this (Goyal et al., 2017): each step then updates the weights and running statistics as much as ``pace`` steps would.
    """

    latent_size: int = 5
    seed: int = 42
    max_epochs: int = 30
    patience: int = 5
    batch_size: int = 300
    learning_rate: float = 1e-3
    validation_percent: int = 35
    shards: int = 0
    pace: int = 1

    def __post_init__(self) -> None:
        counts = (
            self.max_epochs,
            self.patience,
            self.batch_size,
            self.pace,
            self.shards + 1,
        )
        if not 0 < self.validation_percent < 100 or min(counts) < 1:
            raise ValueError(f"cannot train with {self}")


DEFAULT_TRAINING = TrainingSettings()


class Split(NamedTuple):
    """Shops with ``shop_position`` (rank by id) and ``is_validation``, plus the training and validation row counts."""

    shops: DataFrame
    training: int
    validation: int


def train_validation_split(
    shops: DataFrame, validation_percent: int = DEFAULT_TRAINING.validation_percent
) -> Split:
    """Hold out the shops with the highest ids for validation. The training count is the exact share, rounded down."""
    ranked = with_position(shops, [SHOP_ID], "shop_position")
    total = ranked.count()
    num_train = (100 - validation_percent) * total // 100
    return Split(
        ranked.withColumn("is_validation", col("shop_position") > num_train),
        num_train,
        total - num_train,
    )


@dataclass(frozen=True)
class Epoch:
    """Metrics for one epoch. ``loss`` and ``mae`` are means over its training batches, or 0 if there are none.

    Validation runs after training. Epoch 0 represents the initial weights and has only validation metrics.
    """

    number: int
    loss: float | None
    mae: float | None
    val_loss: float
    val_mae: float


@dataclass(frozen=True)
class TrainingRun:
    """Training result, with the ``network`` from the ``best`` epoch: the first with the lowest validation loss.

    ``epochs`` is empty if there were no shops.
    """

    network: Network
    best: Epoch | None
    epochs: list[Epoch]
    shops: int

    def history(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            [(*astuple(epoch), epoch is self.best) for epoch in self.epochs],
            HISTORY_SCHEMA,
        )


@dataclass(frozen=True)
class TrainingSet:
    """A sharded dataset. The first ``training_shards`` shards hold training data and the rest hold validation data."""

    shards: Shards
    training_shards: int
    training: int
    validation: int

    def fit(self, input_size: int, settings: TrainingSettings) -> TrainingRun:
        """Train a network from scratch."""
        return self._run(
            Network.fresh(input_size, settings.latent_size, settings.seed),
            settings,
            first_epoch=1,
        )

    def refit(
        self, initial_network: Network, settings: TrainingSettings
    ) -> TrainingRun:
        """Warm-start from an existing network, which counts as epoch 0 and can be selected as the best."""
        return self._run(initial_network, settings, first_epoch=0)

    def _run(
        self, initial_network: Network, settings: TrainingSettings, first_epoch: int
    ) -> TrainingRun:
        learner = Learner.starting_from(initial_network)
        train_metrics = (None, None)
        epochs = []
        best = None
        best_network = initial_network
        for epoch in range(settings.max_epochs + 1):
            val_metrics, next_learner, next_train_metrics = self._validate_and_advance(
                learner, epoch, settings
            )
            if not np.isfinite(val_metrics).all():
                raise ArithmeticError(
                    f"the validation loss of epoch {epoch} is not finite"
                )
            if epoch >= first_epoch:
                epochs.append(Epoch(epoch, *train_metrics, *val_metrics))
                if best is None or epochs[-1].val_loss < best.val_loss:
                    best, best_network = epochs[-1], learner.network()
                if epoch - best.number >= settings.patience:
                    break
            learner = next_learner
            train_metrics = next_train_metrics
        return TrainingRun(best_network, best, epochs, self.training + self.validation)

    def _validate_and_advance(
        self, learner: Learner, epoch: int, settings: TrainingSettings
    ) -> tuple[tuple, Learner, tuple]:
        """Validate this epoch's weights and train the next epoch from them in parallel, in a single Spark job."""
        network = learner.network()
        training_shards = self.training_shards

        def process_shard(shard_id: int, vectors: np.ndarray) -> np.ndarray:
            sums = np.zeros(5 + learner.state.size)
            if shard_id >= training_shards:
                sums[:2] = _compute_reconstruction_errors(network, vectors)
            else:
                shuffled = np.random.default_rng(
                    [settings.seed, epoch, shard_id]
                ).permutation(vectors)
                updated, loss, mae = learner.after(
                    shuffled, settings.batch_size, settings.learning_rate, settings.pace
                )
                sums[2:5], sums[5:] = (loss, mae, updated.steps), updated.state.ravel()
            return sums * len(vectors)

        sums = self.shards.total(process_shard)
        mse, mae = (sums[:2] / self.validation).tolist()
        val_metrics = mse + network.penalty, mae
        if not self.training:
            return val_metrics, learner, (0.0, 0.0)
        means = sums[2:] / self.training
        return (
            val_metrics,
            Learner(learner.shapes, means[3:].reshape(3, -1), means[2]),
            tuple(means[:2].tolist()),
        )


def _compute_reconstruction_errors(network: Network, vectors: np.ndarray) -> np.ndarray:
    """Return the MSE and MAE, processing ``VALIDATION_BATCH_ROWS`` rows at a time to bound activation memory."""
    batch_errors = (
        network.errors(vectors[start : start + VALIDATION_BATCH_ROWS])
        for start in range(0, len(vectors), VALIDATION_BATCH_ROWS)
    )
    return (
        np.sum(
            [
                (np.square(errors).sum(), np.abs(errors).sum())
                for errors in batch_errors
            ],
            axis=0,
        )
        / vectors.size
    )


def _choose_shard_count(num_shops: int, batch_size: int) -> int:
    """Choose a shard count that grows slowly until ``SHARD_ROWS`` forces it up.

    More shards mean fewer sequential training steps per epoch.
    """
    return max(
        round(math.sqrt(num_shops / batch_size) / 2),
        math.ceil(num_shops / SHARD_ROWS),
        1,
    )


@contextmanager
def training_set(
    vectors: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> Iterator[TrainingSet]:
    """Split and cache ``shop_id, vector`` for reuse across runs. Whole batches are assigned to shards round-robin."""
    shops, num_train, num_val = train_validation_split(
        vectors, settings.validation_percent
    )
    if not num_val:
        raise NoUsableShopsError("there are no usable shops to train on")
    training_shards = settings.shards or _choose_shard_count(
        num_train, settings.batch_size
    )
    if num_train > training_shards * SHARD_ROWS:
        raise ValueError(
            f"{num_train} shops need at least {math.ceil(num_train / SHARD_ROWS)} shards"
        )
    validation_shards = _choose_shard_count(num_val, settings.batch_size)
    batch = f"((shop_position - 1) div {settings.batch_size})"
    shard = expr(
        f"if(is_validation, {training_shards} + {batch} % {validation_shards}, {batch} % {training_shards})"
    )
    with sharded(shops, shard, training_shards + validation_shards) as shards:
        yield TrainingSet(shards, training_shards, num_train, num_val)
