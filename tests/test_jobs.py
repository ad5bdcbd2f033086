"""End-to-end job tests that compare results with brute-force clustering of the same vectors."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstrata.operators.autoencoder.training import TrainingSettings
from shopstrata.operators.density.model import DensityClustering
from shopstrata.operators.features import build_eligible_features
from shopstrata.operators.scaling import RobustScaler
from shopstrata.queries import clusters
from shopstrata.queries.tables import Tables
from tests.brute_force import Hdbscan, adjusted_rand
from tests.comparing import as_arrays, computed_ahead, sorted_rows

FAST_TRAINING = TrainingSettings(max_epochs=3, batch_size=20)
SMALL_CLUSTERS = DensityClustering(8)

QUERIES = (
    clusters.run_segmentation,
    clusters.score_shops,
    clusters.learn_latent_segments,
    clusters.recluster_stability,
    clusters.train_segments,
    clusters.approx_raw_segments,
)


@pytest.fixture(scope="module")
def results(spark, medium_data):
    with computed_ahead(
        lambda query: sorted_rows(query(spark, medium_data)), QUERIES
    ) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def tables(spark, medium_data):
    return Tables(spark, medium_data)


def collect_latent_and_raw_vectors(features_df, representation, raw_scaler=None):
    """Return the IDs, embeddings and scaled features of shops with valid features."""
    ids, latent_vectors = as_arrays(representation.embed(features_df))
    return (
        ids,
        latent_vectors,
        as_arrays((raw_scaler or RobustScaler.fit(features_df)).vectors(features_df))[
            1
        ],
    )


@pytest.fixture(scope="module")
def trained(tables):
    ids, latent_vectors, raw_vectors = collect_latent_and_raw_vectors(
        tables.training_features(), tables.representation()
    )
    return ids, Hdbscan(latent_vectors, 50), Hdbscan(raw_vectors, 50)


def test_training_labels_match_brute_force(results, trained):
    ids, latent_model, raw_model = trained
    assert results(clusters.train_segments) == list(
        zip(ids, latent_model.labels, raw_model.labels, strict=True)
    )
    assert (
        adjusted_rand(
            [label for _, label in results(clusters.approx_raw_segments)],
            raw_model.labels,
        )
        >= 0.9
    )


def test_scoring_uses_training_statistics(results, tables, trained):
    ids, latent_vectors, raw_vectors = collect_latent_and_raw_vectors(
        tables.scoring_features(),
        tables.representation(),
        RobustScaler.fit(tables.training_features()),
    )
    features_by_id = {row[0]: tuple(row) for row in tables.scoring_features().collect()}
    scores = zip(
        ids,
        trained[1].assign(latent_vectors),
        trained[2].assign(raw_vectors),
        strict=True,
    )
    assert results(clusters.score_shops) == [
        (*features_by_id[shop_id], *latent, *raw) for shop_id, latent, raw in scores
    ]


def test_recluster_stability_compares_training_and_scoring_clusters(
    results, tables, trained
):
    ids, *vector_sets = collect_latent_and_raw_vectors(
        tables.scoring_features(), tables.representation()
    )
    common_ids, train_idx, scoring_idx = np.intersect1d(
        trained[0], ids, return_indices=True
    )
    for row, model, vectors in zip(
        results(clusters.recluster_stability), trained[1:], vector_sets, strict=True
    ):
        old_labels = model.labels
        new_labels = Hdbscan(vectors, 50).labels
        summary = (
            old_labels.max() + 1,
            new_labels.max() + 1,
            (old_labels < 0).mean(),
            (new_labels < 0).mean(),
        )
        assert row[1:] == pytest.approx(
            (
                *summary,
                len(common_ids),
                adjusted_rand(old_labels[train_idx], new_labels[scoring_idx]),
            )
        )


def test_latent_segments_match_hdbscan_on_learned_embeddings(results, trained):
    actual = np.array([row[1:] for row in results(clusters.learn_latent_segments)])
    assert np.array_equal(actual[:, 6], Hdbscan(actual[:, :5], 50).labels)
    assert actual[:, 5].mean() < np.square(trained[2].points).mean()


def test_full_run_baseline_scores_match_brute_force(results, tables):
    features_df = build_eligible_features(tables.sales()).checkpoint()
    ids, raw_vectors = as_arrays(RobustScaler.fit(features_df).vectors(features_df))
    assert [(row[0], row[3:]) for row in results(clusters.run_segmentation)] == list(
        zip(ids, Hdbscan(raw_vectors, 50).assign(raw_vectors), strict=True)
    )
