"""Physical plan tests for relational queries: column pruning, shuffle counts and disallowed operators."""

import re

import pytest

from shopstrata.queries import embeddings, features, reports, sales
from tests.comparing import physical_plan

PERIOD_COLUMNS = {"shop_id", "year", "month"}
SALES_COLUMNS = PERIOD_COLUMNS | {"product_id", "sales_qty"}
LABEL_COLUMNS = {"shop_id", "run_date", "latent_cluster", "raw_cluster"}

# Expected scan columns and maximum shuffle count for each query.
PLAN_LIMITS = {
    sales.shop_activity: (PERIOD_COLUMNS, 2),
    sales.monthly_shop_sales: (SALES_COLUMNS, 3),
    sales.approx_monthly_assortment: (SALES_COLUMNS, 1),
    sales.yearly_growth: (SALES_COLUMNS, 3),
    features.build_features_all_shops: (SALES_COLUMNS, 3),
    reports.strategy_comparison: (LABEL_COLUMNS, 3),
    reports.segment_migration: (LABEL_COLUMNS, 3),
}


@pytest.mark.parametrize(
    "query", PLAN_LIMITS, ids=[query.__name__ for query in PLAN_LIMITS]
)
def test_plan_has_single_pruned_scan_and_bounded_shuffles(spark, small_data, query):
    expected_cols, max_shuffles = PLAN_LIMITS[query]
    plan = physical_plan(query(spark, small_data))
    [scanned_cols] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_cols)) == expected_cols
    assert plan.count("Exchange hashpartitioning") <= max_shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [features.scale_features, embeddings.encode_shops, embeddings.reconstruct_features],
)
def test_model_inference_does_not_shuffle(spark, small_data, query):
    assert not re.search(
        "Exchange|BatchEvalPython", physical_plan(query(spark, small_data))
    )
