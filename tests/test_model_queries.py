"""Tests for queries that train models, run with their production settings."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shopstrata.operators.eligibility import compute_shop_activity
from shopstrata.operators.features import build_eligible_features
from shopstrata.operators.scaling import RobustScaler
from shopstrata.queries import clusters, embeddings
from shopstrata.queries.tables import Tables
from shopstrata.schema import FEATURES, feature_names
from tests.brute_force import Hdbscan, adjusted_rand
from tests.comparing import as_arrays, computed_ahead, sorted_rows
from tests.point_sets import diffuse_points
from tests.test_autoencoder import validation_metrics, validation_shops

QUERIES = (
    clusters.segment_custom_features,
    clusters.backtest_frozen_segments,
    clusters.seed_stability,
    clusters.retrain_stability,
    clusters.rescore_after_updates,
    embeddings.latent_size_sweep,
    embeddings.train_autoencoder,
    embeddings.warm_start_autoencoder,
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


def assert_early_stopping(epochs, losses, is_best):
    best_idx = int(np.argmin(losses))
    assert list(is_best) == [i == best_idx for i in range(len(losses))]
    assert list(epochs) == list(range(epochs[0], min(30, epochs[best_idx] + 5) + 1))


def test_training_history_and_latent_size_sweep(results, tables):
    epochs, _, _, losses, errors, is_best = zip(
        *results(embeddings.train_autoencoder), strict=True
    )
    assert_early_stopping(epochs, losses, is_best)
    scaled = as_arrays(
        RobustScaler.fit(tables.training_features()).vectors(tables.training_features())
    )[1]
    assert (
        epochs[0] == 1
        and min(losses) < np.square(scaled[65 * len(scaled) // 100 :]).mean()
    )

    sweep = results(embeddings.latent_size_sweep)
    best_idx = is_best.index(True)
    assert [row[:2] for row in sweep] == [(2, 1087), (5, 1177), (10, 1327), (13, 1417)]
    assert sweep[1][2:6] == (
        len(epochs),
        epochs[best_idx],
        losses[best_idx],
        errors[best_idx],
    )
    assert [row[6] for row in sweep] == [
        row[4] == min(other[4] for other in sweep) for row in sweep
    ]


def test_warm_start_uses_stored_network_loss_as_baseline(results, tables):
    epochs, initial_losses, losses, _, is_best = zip(
        *results(embeddings.warm_start_autoencoder), strict=True
    )
    stored_model = tables.representation()
    expected = validation_metrics(
        stored_model.network, validation_shops(stored_model, tables.scoring_features())
    )[0]
    assert_early_stopping(epochs, losses, is_best)
    assert (
        epochs[0] == 0
        and set(initial_losses) == {losses[0]}
        and losses[0] == pytest.approx(expected)
    )


def test_stability_reports_share_reference_segments(results, tables):
    training_ids, scoring_ids = (
        set(as_arrays(tables.scaler().vectors(features_df))[0])
        for features_df in (tables.training_features(), tables.scoring_features())
    )
    reseeded = results(clusters.seed_stability)
    retrained = results(clusters.retrain_stability)
    assert [row[0] for row in reseeded] == [row[0] for row in retrained]
    assert (sum(row[1] for row in reseeded), sum(row[1] for row in retrained)) == (
        len(training_ids),
        len(training_ids & scoring_ids),
    )
    assert all(
        num_reruns == 2 and 0 <= minimum <= mean <= 1
        for _, _, num_reruns, _, mean, minimum, _ in reseeded
    )
    for _, num_shops, _, num_shared, jaccard, is_recovered, _ in retrained:
        assert jaccard <= num_shared / num_shops and is_recovered == (jaccard >= 0.75)


def test_backtest_matches_brute_force_for_all_year_pairs(results, tables):
    years = [
        year
        for (year,) in sorted_rows(tables.sales().select("year").dropna().distinct())
    ]
    year_end_dfs = (
        build_eligible_features(tables.sales().filter(f"year <= {year}"))
        for year in years
    )
    snapshots = dict(
        zip(
            years,
            map(as_arrays, map(tables.representation().embed, year_end_dfs)),
            strict=True,
        )
    )
    models = {
        year: Hdbscan(points, 50) for year, (ids, points) in snapshots.items() if ids
    }
    expected = []
    for train_year, test_year in combinations(models, 2):
        ids, points = snapshots[test_year]
        frozen_labels, strengths = map(
            np.array, zip(*models[train_year].assign(points), strict=True)
        )
        labelings = (frozen_labels, models[test_year].labels)
        counts = (
            len(ids),
            len(set(ids) - set(snapshots[train_year][0])),
            *(len(set(labels) - {-1}) for labels in labelings),
        )
        metrics = (
            *((labels < 0).mean() for labels in labelings),
            strengths.mean(),
            adjusted_rand(*labelings),
        )
        expected.append(pytest.approx((train_year, test_year, *counts, *metrics)))
    assert results(clusters.backtest_frozen_segments) == expected and len(expected) > 2


def test_custom_features_are_clustered_in_latent_and_raw_spaces(results, tables):
    activity_df = compute_shop_activity(tables.sales()).select(
        "shop_id", "total_active_months", "avg_active_months_per_year"
    )
    features_df = (
        build_eligible_features(tables.sales())
        .join(activity_df, "shop_id")
        .checkpoint()
    )
    ids, raw = as_arrays(
        RobustScaler.fit(features_df, feature_names(features_df)).vectors(features_df)
    )
    actual = results(clusters.segment_custom_features)
    latent = np.array([row[1:6] for row in actual])
    expected = zip(
        ids,
        Hdbscan(latent, 50).assign(latent),
        Hdbscan(raw, 50).assign(raw),
        strict=True,
    )
    assert [(row[0], row[7:9], row[9:]) for row in actual] == list(expected)
    assert (
        raw.shape[1] == 31
        and np.mean([row[6] for row in actual]) < np.square(raw).mean()
    )


@pytest.mark.parametrize("rank", [2, 5])
def test_approx_raw_segments_match_brute_force_on_diffuse_data(spark, tmp_path, rank):
    columns = dict(zip(FEATURES, diffuse_points(4000, rank).T.copy(), strict=True))
    pq.write_table(
        pa.table({"shop_id": range(4000), **columns}),
        tmp_path / "shop_features.parquet",
    )
    features_df = Tables(spark, str(tmp_path)).training_features()
    expected = Hdbscan(
        as_arrays(RobustScaler.fit(features_df).vectors(features_df))[1], 50
    ).labels
    assert sorted_rows(clusters.approx_raw_segments(spark, str(tmp_path))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "query",
    [
        clusters.learn_latent_segments,
        clusters.segment_custom_features,
        clusters.backtest_frozen_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert sorted_rows(query(spark, empty_data)) == []
