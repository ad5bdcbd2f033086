import math

import numpy as np
import pytest

from shopstrata.operators.scaling import RobustScaler, compute_scaler_statistics
from shopstrata.queries import features, reports
from shopstrata.queries.reports_sql import PUBLISHED_PREDICTIONS
from shopstrata.runtime import create_small_dataframe
from shopstrata.schema import FEATURES, STRATEGIES, SchemaError
from shopstrata.sources.tables import write_parquet
from tests.comparing import sorted_rows, run_sql

FEATURE_NAMES = ("a", "b", "empty")


@pytest.fixture(scope="module")
def table(spark):
    columns = [
        range(7),
        [1, 2, 3, 4, 5, 100, math.inf],
        [7, 7, 7, 7, 7, 9, math.nan],
        [None] * 7,
    ]
    return create_small_dataframe(
        spark,
        zip(*columns, strict=True),
        {"shop_id": "bigint", **dict.fromkeys(FEATURE_NAMES, "double")},
    )


def assert_within_rank_error(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    ranks = np.clip(
        [
            math.floor((probability - 0.001) * len(values)),
            math.ceil((probability + 0.001) * len(values)) + 1,
        ],
        1,
        len(values),
    )
    low, high = np.sort(values)[ranks - 1]
    assert low <= estimate <= high


def test_scaler_interpolates_quartiles_and_survives_save_and_load(
    spark, table, tmp_path
):
    scaler = RobustScaler.fit(table, FEATURE_NAMES)
    assert scaler == RobustScaler(FEATURE_NAMES, (3.5, 7.0, None), (2.5, 1.0, 1.0))
    scaler.save(spark, str(tmp_path))
    assert RobustScaler.load(spark, str(tmp_path)) == scaler
    scaled_df = scaler.transform(table.select(*reversed(table.columns)))
    assert sorted_rows(scaled_df)[-2:] == [(5, 38.6, 2.0, None), (6, None, None, None)]


@pytest.mark.parametrize("column", ["shop_id", "b"])
def test_transform_reports_missing_column(table, column):
    with pytest.raises(SchemaError, match=column):
        RobustScaler(FEATURE_NAMES, (0.0,) * 3, (1.0,) * 3).transform(
            table.drop(column)
        )


def test_scaler_loads_from_approximate_statistics(spark, table, tmp_path):
    write_parquet(
        compute_scaler_statistics(table, FEATURE_NAMES, exact=False), str(tmp_path)
    )
    assert RobustScaler.load(spark, str(tmp_path)) == RobustScaler(
        FEATURE_NAMES, (3.0, 7.0, None), (3.0, 1.0, 1.0)
    )


def test_approximate_quartiles_are_within_rank_error(spark, large_data):
    shops = run_sql("FROM shop_features", large_data).to_pandas()
    actual = features.approx_robust_scaler(spark, large_data).collect()
    assert {row.feature for row in actual} == set(FEATURES)
    for row in actual:
        values = shops[row.feature][np.isfinite].to_numpy()
        assert (row.value_count, row.scale) == (len(values), row.q3 - row.q1 or 1)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.center, 0.5),
            (row.q3, 0.75),
        ):
            assert_within_rank_error(estimate, values, probability)


@pytest.mark.parametrize("data", ["large_data", "odd_data"])
def test_approximate_profile_has_exact_moments_and_medians_within_rank_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    shops = run_sql(PUBLISHED_PREDICTIONS, data_dir).to_pandas()
    actual = reports.approx_segment_profile(spark, data_dir).collect()
    assert len(actual) == len(FEATURES) * sum(
        shops[strategy].nunique() for strategy in STRATEGIES
    )
    for row in actual:
        values = shops.loc[shops[row.cluster_type] == row.cluster, row.feature].dropna()
        moments = [
            None if math.isnan(moment) else moment
            for moment in (values.mean(), values.std())
        ]
        assert [row.value_count, row.mean_value, row.std_value] == pytest.approx(
            [len(values), *moments]
        )
        if len(values):
            assert_within_rank_error(row.median_value, values.to_numpy(), 0.5)
        else:
            assert row.median_value is None
