"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from shopstrata.queries import (
    embeddings,
    embeddings_sql,
    features,
    features_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
)
from tests.comparing import assert_same_table, computed_ahead, run_sql

SQL_CASES = [
    (sales.ingest_sales_csv, sales_sql.LOADED_EXPORT_LINES),
    (sales.quarantine_sales_csv, sales_sql.QUARANTINED_EXPORT_LINES),
    (sales.sales_quality_report, sales_sql.SALES_QUALITY),
    (sales.merge_sales_updates, sales_sql.MERGED_SALES),
    (sales.yearly_activity, sales_sql.YEARLY_ACTIVITY),
    (sales.shop_activity, sales_sql.SHOP_ACTIVITY),
    (sales.eligible_shops, sales_sql.ELIGIBLE_SHOPS),
    (sales.eligible_sales, sales_sql.ELIGIBLE_SALES),
    (sales.eligibility_funnel, sales_sql.ELIGIBILITY_FUNNEL),
    (sales.eligibility_threshold_sweep, sales_sql.ELIGIBILITY_BY_THRESHOLD),
    (sales.monthly_shop_sales, sales_sql.MONTHLY_SALES_SHARES),
    (sales.yearly_growth, sales_sql.YEARLY_GROWTH),
    (features.prepare_features, features_sql.ELIGIBLE_FEATURES),
    (features.prepare_features_from_orders, features_sql.CUSTOMER_FEATURES),
    (features.build_features_all_shops, features_sql.ALL_SHOP_FEATURES),
    (features.seasonality_profile, features_sql.SEASONALITY_FEATURES),
    (features.sales_variation, features_sql.VARIATION_FEATURES),
    (features.sales_entropy, features_sql.ENTROPY_FEATURE),
    (features.median_growth, features_sql.GROWTH_FEATURES),
    (features.refresh_features, features_sql.FEATURE_CHANGES),
    (features.backfill_feature_snapshots, features_sql.YEAR_END_FEATURES),
    (features.features_as_known_at, features_sql.FEATURES_AT_CUTOFF),
    (features.validate_feature_files, features_sql.FEATURE_PROBLEMS),
    (features.fit_robust_scaler, features_sql.SCALER_STATISTICS),
    (features.scale_features, features_sql.SCALED_FEATURES),
    (features.feature_drift, features_sql.FEATURE_DRIFT),
    (embeddings.validation_split, embeddings_sql.VALIDATION_SPLIT),
    (embeddings.encode_shops, embeddings_sql.SHOP_EMBEDDINGS),
    (embeddings.reconstruct_features, embeddings_sql.RECONSTRUCTED_FEATURES),
    (embeddings.reconstruction_error, embeddings_sql.RECONSTRUCTION_ERRORS),
    (embeddings.reconstruction_outliers, embeddings_sql.WORST_RECONSTRUCTED_SHOPS),
    (embeddings.embedding_drift, embeddings_sql.EMBEDDING_DRIFT),
    (reports.upsert_current_segments, reports_sql.CURRENT_SEGMENTS),
    (reports.publish_predictions, reports_sql.PUBLISHED_PREDICTIONS),
    (reports.segment_insights, reports_sql.SEGMENT_INSIGHTS),
    (reports.segment_signatures, reports_sql.SEGMENT_SIGNATURES),
    (reports.strategy_comparison, reports_sql.STRATEGY_COMPARISON),
    (reports.segment_sizes, reports_sql.SEGMENT_SIZES),
    (reports.strategy_crosstab, reports_sql.STRATEGY_CROSSTAB),
    (reports.strength_distribution, reports_sql.STRENGTH_HISTOGRAM),
    (reports.segment_exemplars, reports_sql.SEGMENT_EXEMPLARS),
    (reports.segment_sales_trend, reports_sql.SEGMENT_SALES_TREND),
    (reports.segment_top_products, reports_sql.SEGMENT_TOP_PRODUCTS),
    (reports.segment_product_gaps, reports_sql.SEGMENT_PRODUCT_GAPS),
    (reports.segment_migration, reports_sql.SEGMENT_MIGRATION),
    (reports.segment_stability, reports_sql.SEGMENT_STABILITY),
    (reports.match_clusters_across_runs, reports_sql.CLUSTER_PREDECESSORS),
    (reports.segment_membership_spells, reports_sql.MEMBERSHIP_SPELLS),
]


@pytest.fixture(scope="module", params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with computed_ahead(
        lambda query: query(spark, data_dir).toArrow(),
        [query for query, _ in SQL_CASES],
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("query", "sql"), SQL_CASES, ids=[query.__name__ for query, _ in SQL_CASES]
)
def test_query_matches_reference_sql(results, data_dir, query, sql):
    assert_same_table(results[query].result(), run_sql(sql, data_dir))
