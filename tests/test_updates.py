"""Table updates are idempotent and independent of batching and order."""

from pyspark.sql.functions import col

from shopstrata.operators.history import collect_run_dates
from shopstrata.plans.sales import SalesStore
from shopstrata.plans.serving import CurrentSegments
from shopstrata.queries.features_sql import UPDATED_FEATURES
from shopstrata.queries.reports_sql import CURRENT_SEGMENTS
from shopstrata.queries.sales_sql import HAS_COMPLETE_KEY, MERGED_SALES
from shopstrata.queries.tables import Tables
from tests.comparing import assert_matches_sql


def test_sales_merge_handles_duplicate_and_out_of_order_batches(
    spark, odd_data, tmp_path
):
    tables = Tables(spark, odd_data)
    store = SalesStore(spark, str(tmp_path))
    store.load(tables.sales())
    for batch_index in (2, 0, 1, 2):
        store.merge(tables.updates().filter(col("update_id") % 3 == batch_index))
    assert_matches_sql(store.table.read().drop("received_at"), MERGED_SALES, odd_data)
    assert_matches_sql(
        store.quarantine.read(),
        f"SELECT DISTINCT * FROM sales_updates WHERE NOT ({HAS_COMPLETE_KEY})",
        odd_data,
    )


def test_load_history_handles_duplicate_and_out_of_order_runs(
    spark, odd_data, tmp_path
):
    history_df = Tables(spark, odd_data).history()
    current_segments = CurrentSegments(spark, str(tmp_path))
    run_dates = collect_run_dates(history_df)
    for batch_dates in (run_dates[-1:], run_dates[:3], run_dates[2:]):
        current_segments.load_history(
            history_df.filter(col("run_date").isin(batch_dates))
        )
    assert_matches_sql(current_segments.read(), CURRENT_SEGMENTS, odd_data)
