"""Queries for sales ingestion, data quality checks, upserts and aggregation."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import eligibility, quality, sales
from shopstrata.plans.sales import SalesStore, ingest_export
from shopstrata.queries.tables import Tables
from shopstrata.runtime import new_work_path
from shopstrata.sources.exports import Export
from shopstrata.sources.tables import write_parquet

TENURE_YEARS_GRID = (0.5, 1.0, 2.0, 3.0)
ACTIVE_MONTHS_GRID = (3.0, 4.5, 6.0, 9.0)


def _load_export(spark: SparkSession, data_dir: str) -> Export:
    return Export.from_lines(Tables(spark, data_dir).read("sales_export_lines"))


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid CSV export lines into a typed sales table and return it."""
    work_dir = new_work_path(spark, "ingest")
    return ingest_export(
        _load_export(spark, data_dir), f"{work_dir}/sales", f"{work_dir}/quarantine"
    )[0]


def quarantine_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines with their location and rejection reason, so the sender can fix them."""
    return write_parquet(
        _load_export(spark, data_dir).quarantine(), new_work_path(spark, "quarantine")
    )


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, product returns and duplicate keys for each month of sales."""
    return quality.compute_sales_quality(Tables(spark, data_dir).sales())


def merge_sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new months, late-arriving rows and corrections into the sales table and return the result."""
    tables = Tables(spark, data_dir)
    store = SalesStore(spark, new_work_path(spark, "sales"))
    store.load(tables.sales())
    store.merge(tables.updates())
    return store.table.read().drop("received_at")


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active months for each shop and year."""
    return eligibility.compute_yearly_activity(Tables(spark, data_dir).sales())


def shop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's tenure, average active months per year and eligibility for segmentation."""
    return eligibility.compute_shop_activity(Tables(spark, data_dir).sales())


def eligible_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the shops eligible for segmentation."""
    return eligibility.get_eligible_shops(Tables(spark, data_dir).sales())


def eligible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows for eligible shops."""
    return eligibility.filter_eligible_sales(Tables(spark, data_dir).sales())


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and shops that pass the eligibility filter, and break down exclusions by reason."""
    return eligibility.eligibility_funnel(Tables(spark, data_dir).sales())


def eligibility_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eligible shop count and sales volume for each combination of thresholds."""
    rules = [
        eligibility.EligibilityRule(*pair)
        for pair in product(TENURE_YEARS_GRID, ACTIVE_MONTHS_GRID)
    ]
    return eligibility.sweep_thresholds(Tables(spark, data_dir).sales(), rules)


def monthly_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's monthly quantity, distinct product count and share of its lifetime volume."""
    return sales.compute_sales_shares(
        sales.build_monthly_series(Tables(spark, data_dir).sales())
    )


def approx_monthly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's monthly quantity and approximate distinct product count in bounded memory."""
    return sales.approx_monthly_sales(Tables(spark, data_dir).sales())


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's years chronologically and compute volume and assortment growth over the prior observed year."""
    return sales.compute_yearly_growth(
        sales.build_monthly_series(Tables(spark, data_dir).sales())
    )
