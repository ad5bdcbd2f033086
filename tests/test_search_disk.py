"""Tests that large shuffle files are deleted as soon as the step that uses them completes."""

from pathlib import Path

import numpy as np
import pytest

from shopstrata.operators.density.model import DensityClustering
from shopstrata.operators.spatial import blocks
from shopstrata.queries.features_sql import ELIGIBLE_FEATURES
from shopstrata.runtime import settled, written
from tests import brute_force
from tests.comparing import make_vectors_df, sorted_rows
from tests.point_sets import make_ids, many_dimensions, make_query_points


@pytest.fixture
def new_shuffle_bytes(spark, monkeypatch):
    """Return a callable that reports the total size of shuffle files created since fixture setup.

    Retains references to checkpointed DataFrames so garbage collection cannot remove their shuffle files.
    """
    dataframe_cls = type(spark.range(0))
    retained_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: retained_dfs.append(df) or original_checkpoint(df),
    )
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def test_fit_cleans_up_vector_shuffle_files(spark, new_shuffle_bytes):
    points = np.random.default_rng(0).normal(size=(4000, 29))
    fit_result = DensityClustering(20).fit(
        written(make_vectors_df(spark, make_ids(points), points))
    )
    assert new_shuffle_bytes() < points.nbytes
    assert fit_result.labels.count() == 4000


def test_multi_pass_search_preserves_cluster_labels_and_scores(spark, monkeypatch):
    first_col_per_pass = []
    points = many_dimensions()
    queries = make_query_points(many_dimensions())
    monkeypatch.setattr(blocks, "WAVE_COPIES", 0.3)
    monkeypatch.setattr("shopstrata.operators.density.reachability.SCOUT_RATIO", 1)
    monkeypatch.setattr(
        blocks,
        "settled",
        lambda df: first_col_per_pass.append(df.columns[0]) or settled(df),
    )
    clustering = DensityClustering(
        20, budget=blocks.Budget(block_points=100, wave_visits=1)
    )
    fit_result = clustering.fit(make_vectors_df(spark, make_ids(points), points))
    expected = brute_force.Hdbscan(points, 20)
    scored_df = fit_result.model.assign(
        make_vectors_df(spark, make_ids(queries), queries)
    )
    assert [
        label for _, label in sorted_rows(fit_result.labels)
    ] == expected.labels.tolist()
    assert [row[1:] for row in sorted_rows(scored_df)] == expected.assign(queries)
    assert set(first_col_per_pass) == {"point", "left", "ids"}
