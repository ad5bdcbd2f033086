"""Tests that sales are repartitioned by size, with unchanged results, when all tables are treated as large."""

import re

import pytest

from shopstrata.operators.features import build_year_end_features
from shopstrata.queries import features, features_sql, sales, sales_sql
from shopstrata.queries.tables import Tables
from shopstrata.sources import sizing
from tests.comparing import assert_matches_sql, physical_plan


@pytest.fixture(autouse=True)
def all_tables_large(monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)


def repartition_counts(df):
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df))
    ]


def test_snapshot_partition_count_scales_with_sales_size(spark, odd_data, monkeypatch):
    assert_matches_sql(
        features.backfill_feature_snapshots(spark, odd_data),
        features_sql.YEAR_END_FEATURES,
        odd_data,
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    sales_df = Tables(spark, odd_data).sales()
    assert (
        repartition_counts(build_year_end_features(sales_df, [2022, 2023]))
        == [sizing.estimate_num_partitions(sales_df)] * 2
    )
    assert sizing.estimate_num_partitions(sales_df) > 1000


def test_quality_report_repartitions_once_and_matches_sql(spark, odd_data):
    report_df = sales.sales_quality_report(spark, odd_data)
    assert len(repartition_counts(report_df)) == 1
    assert_matches_sql(report_df, sales_sql.SALES_QUALITY, odd_data)
