from dataclasses import replace

import numpy as np
import pytest

from shopstrata.operators import shards
from shopstrata.operators.autoencoder.descent import Learner, backpropagate
from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.autoencoder.training import (
    TrainingSettings,
    training_set,
    train_validation_split,
)
from tests.comparing import as_arrays, make_vectors_df, sorted_rows

FAST_TRAINING = TrainingSettings(latent_size=2, max_epochs=3, batch_size=20)


def validation_shops(representation, features_df) -> np.ndarray:
    scaled = as_arrays(representation.scaler.vectors(features_df))[1]
    return scaled[65 * len(scaled) // 100 :]


def validation_metrics(network: Network, points: np.ndarray) -> tuple[float, float]:
    errors = network.errors(points)
    return np.square(errors).mean() + network.penalty, np.abs(errors).mean()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tensors = {
        name: tensor + rng.normal(0, 0.2, tensor.shape)
        for name, tensor in Network.fresh(9, 3, 0).tensors.items()
    }
    batch = rng.normal(size=(12, 9))
    gradients = backpropagate(tensors, batch).gradients
    assert set(gradients) == {
        name for name in tensors if not name.endswith(("mean", "var"))
    }
    for name, gradient in gradients.items():
        direction = rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            backpropagate(
                {**tensors, name: tensors[name] + step * direction}, batch
            ).loss
            for step in (1e-6, -1e-6)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-5, abs=1e-8
        ), name


def test_first_adam_step_moves_by_learning_rate_and_updates_running_mean():
    network = Network.fresh(9, 3, 0)
    batch = np.random.default_rng(0).normal(3, 1, (50, 9))
    updated_network = (
        Learner.starting_from(network).after(batch, 50, 0.001)[0].network()
    )
    assert updated_network.tensors["b4"] == pytest.approx(np.full(9, 0.001), rel=1e-3)
    assert updated_network.tensors["bn1_mean"] == pytest.approx(
        0.01 * batch.mean(axis=0)
    )


def test_embeddings_are_identical_across_batch_sizes():
    network = Network.fresh(29, 13, 0)
    rows = np.random.default_rng(0).normal(size=(257, 29))
    assert np.array_equal(
        network.encode(rows), np.vstack([network.encode(row[None]) for row in rows])
    )


def test_custom_size_network_round_trips_and_validates_shapes(spark, tmp_path):
    network = Network.fresh(12, 4, 0)
    rows = np.random.default_rng(0).normal(size=(5, 12))
    network.save(spark, str(tmp_path))
    assert np.array_equal(
        Network.load(spark, str(tmp_path)).reconstruct(rows), network.reconstruct(rows)
    )
    with pytest.raises(ValueError, match="tensors"):
        Network({**network.tensors, "b4": np.zeros(3)})


@pytest.mark.parametrize(("shops", "training"), [(1, 0), (2, 1), (20, 13), (99, 64)])
def test_split_sizes_are_exact(spark, shops, training):
    split = train_validation_split(spark.range(shops).toDF("shop_id"))
    assert sorted_rows(split.shops) == [
        (shop_id, shop_id + 1, shop_id >= training) for shop_id in range(shops)
    ]


def test_training_is_invariant_to_row_order_and_aggregation_fan_in(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(2000, 8))
    vectors_df = make_vectors_df(spark, list(range(2000)), points)

    def compute_val_losses(df):
        with training_set(df, FAST_TRAINING) as dataset:
            assert dataset.training_shards > 2
            return [epoch.val_loss for epoch in dataset.fit(8, FAST_TRAINING).epochs]

    expected = compute_val_losses(vectors_df)
    assert (
        expected == sorted(expected, reverse=True)
        and compute_val_losses(vectors_df.repartition(7)) == expected
    )
    monkeypatch.setattr(shards, "FAN_IN", 2)
    assert compute_val_losses(vectors_df) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("shard_count", [1, 4, 13])
def test_shards_use_configured_learning_rate_and_momentum(spark, shard_count):
    points = np.random.default_rng(0).normal(3, 1, (400, 9))
    settings = TrainingSettings(
        latent_size=3, max_epochs=1, batch_size=260 // shard_count, shards=shard_count
    )
    with training_set(
        make_vectors_df(spark, list(range(400)), points), settings
    ) as dataset:
        assert dataset.shards.table.rdd.getNumPartitions() > min(shard_count, 4)
        updated_tensors = dataset.fit(9, settings).network.tensors
    assert updated_tensors["b4"] == pytest.approx(np.full(9, 0.001), rel=1e-3)
    assert updated_tensors["bn1_mean"] == pytest.approx(
        0.01 * points[:260].mean(axis=0)
    )


def test_single_shop_is_used_only_for_validation(spark):
    with training_set(
        make_vectors_df(spark, [1], np.ones((1, 8))), FAST_TRAINING
    ) as dataset:
        epochs = dataset.fit(8, FAST_TRAINING).epochs
    assert {(epoch.loss, epoch.mae) for epoch in epochs} == {(0, 0)} and epochs[
        0
    ].val_loss > 0


def test_distributed_training_loss_is_comparable_to_single_node(spark):
    rng = np.random.default_rng(0)
    # Layer normalization removes two degrees of freedom, so a 2D subspace needs a latent size of four.
    points = rng.normal(size=(4000, 2)) @ rng.normal(size=(2, 12))
    settings = replace(FAST_TRAINING, latent_size=4, max_epochs=8, shards=6, pace=6)
    with training_set(
        make_vectors_df(spark, list(range(4000)), points), settings
    ) as dataset:
        assert dataset.training_shards > 4
        sharded_loss = dataset.fit(12, settings).best.val_loss

    learner = Learner.starting_from(
        Network.fresh(12, settings.latent_size, settings.seed)
    )
    for _ in range(settings.max_epochs):
        learner, _, _ = learner.after(
            rng.permutation(points[:2600]), settings.batch_size, settings.learning_rate
        )
    single_node_loss = validation_metrics(learner.network(), points[2600:])[0]
    assert sharded_loss < 1.15 * single_node_loss < 0.5 * np.square(points).mean()


def test_early_stopping_restores_best_weights(spark):
    rng = np.random.default_rng(0)
    # The training and validation sets have opposite means, so validation loss soon starts to increase.
    points = np.vstack([rng.normal(3, 1, (65, 8)), rng.normal(-3, 1, (35, 8))])
    settings = replace(FAST_TRAINING, max_epochs=30, patience=2, learning_rate=0.05)
    with training_set(
        make_vectors_df(spark, list(range(100)), points), settings
    ) as dataset:
        run = dataset.fit(8, settings)
    assert len(run.epochs) == run.best.number + 2 < 30
    assert run.best.val_loss == min(epoch.val_loss for epoch in run.epochs)
    assert validation_metrics(run.network, points[65:]) == pytest.approx(
        (run.best.val_loss, run.best.val_mae)
    )
