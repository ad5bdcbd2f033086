"""Tests that refreshing features from stored sales shuffles monthly aggregates rather than raw rows."""

import re

from pyspark.sql.functions import col

from shopstrata.operators import joins
from shopstrata.operators.sales import FIRST_ROW_FLAG, build_monthly_series
from shopstrata.plans.sales import SalesStore
from shopstrata.queries.features_sql import UPDATED_FEATURES
from shopstrata.queries.tables import Tables
from shopstrata.sources import sizing
from shopstrata.streaming.features import FeatureRefresh
from tests.comparing import assert_matches_sql, physical_plan, sorted_rows


def test_monthly_series_from_stored_sales_avoids_shuffling_raw_rows(
    spark, tmp_path, capsys
):
    base_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 7, id % 50000) AS n", "id"
    )
    sales_df = base_df.selectExpr(
        "nullif(n % 10, 9) AS shop_id",
        "nullif(n div 10, 5) AS product_id",
        "2024 AS year",
        "int(n % 13 + 1) AS month",
        "if(id % 11 = 0, double('nan'), id % 7 / 4) AS sales_qty",
    )
    job = FeatureRefresh(spark, str(tmp_path))
    job.sales.load(sales_df)
    series_df = build_monthly_series(job.sales.table.read())
    series_df.collect()
    series_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 3000
    assert sorted_rows(series_df) == sorted_rows(build_monthly_series(sales_df))
    assert job.sales.table.read().count() == 90_000
    assert job.sales.table.read().filter(col(FIRST_ROW_FLAG).isNull()).count() >= 30_000


def test_approx_key_filter_avoids_shuffle_for_large_key_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    filtered_df = joins.build_approx_key_filter(spark.range(0, 30_000, 3))(
        spark.range(30_000)
    )
    assert "Exchange hashpartitioning" not in physical_plan(filtered_df)
    assert (
        filtered_df.filter("id % 3 = 0").count() == 10_000
        and filtered_df.count() < 11_000
    )


def test_large_batch_refresh_handles_sales_stored_without_first_row_flags(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    tables = Tables(spark, odd_data)
    job_dir = str(tmp_path / "job")
    landing_dir = str(tmp_path / "landing")
    SalesStore(spark, job_dir).load(tables.sales())
    tables.updates().repartition(2).write.parquet(landing_dir)
    job = FeatureRefresh(spark, job_dir)
    job.begin_with(tables.sales())
    job.catch_up(job.source(landing_dir, 1))
    assert_matches_sql(job.features.table.read(), UPDATED_FEATURES, odd_data)
