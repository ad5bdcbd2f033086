import numpy as np
import pytest
from pyspark.sql.functions import col

from shopstrata.functions.scalars import round_scaled
from shopstrata.operators.eligibility import EligibilityRule, compute_shop_activity
from shopstrata.operators.features import build_features, build_eligible_features
from shopstrata.operators.sales import SalesColumns, approx_monthly_sales
from shopstrata.queries import sales as sales_queries
from shopstrata.queries.sales_sql import MONTHLY_SALES
from shopstrata.queries.tables import Tables
from shopstrata.runtime import create_small_dataframe
from shopstrata.schema import FEATURES, sales_schema
from shopstrata.sources.tables import read_table
from tests.comparing import physical_plan, sorted_rows, run_sql


def make_monthly_sales(shop_id, years, last_month, quantity, products=(1,)):
    return [
        (shop_id, product_id, year, month, quantity)
        for year in years
        for month in range(1, last_month + 1)
        for product_id in products
    ]


SALES = [
    *make_monthly_sales(1, [2021, 2022], 12, 10.0),
    *make_monthly_sales(2, [2021], 6, 10.0),
    *make_monthly_sales(2, [2022], 6, 10.0, products=(1, 2)),
    *make_monthly_sales(3, [2021], 11, 5.0),
    *make_monthly_sales(4, [2020, 2021, 2022], 4, 5.0),
    *make_monthly_sales(5, [2019], 6, 10.0),
    *make_monthly_sales(5, [2022], 6, 15.0),
    *make_monthly_sales(6, [2021], 12, 0.0),
    *[
        (7, 1, year, 1, quantity)
        for year, quantity in enumerate([0.0, 10.0, 11.0, 22.0], 2019)
    ],
    (8, 1, 2021, 1, 1.015),
    *[
        (9, 1, 2021, month, quantity)
        for month, quantity in enumerate([10.0, -5.0, 15.0], 1)
    ],
    *[(10, 1, 2021, 1, 0.0), (10, 1, 2022, 1, 10.0)],
    *[(11, 1, 2021, 1, 4.0), (11, 1, 2021, 1, 4.0), (11, None, 2021, 2, None)],
    *[(None, 1, 2021, 1, 1.0), (1, 1, None, 1, 1.0), (1, 1, 2021, None, 1.0)],
]

CHECKED_FEATURES = (
    "avg_sales_qty_month_1",
    "avg_sales_qty_month_12",
    "avg_unique_products_month_1",
    *FEATURES[24:],
)

# Hand-computed rows: the shop ID, then the feature values in CHECKED_FEATURES order.
EXPECTED = {
    "entropy exceeds 1": (1, 10, 10, 1, 0, 0, 1.278943, 0, 0),
    "assortment doubles": (2, 15, 0, 1.5, 0.348155, 0.348155, 1.355245, 1, 1),
    "a single year has no growth": (3, 5, 0, 1, 0, 0, 1, 0, 0),
    "entropy is normalised by month numbers": (4, 5, 0, 1, 0, 0, 1.792481, 0, 0),
    "growth skips missing years": (5, 12.5, 0, 1, 0.208893, 0, 1.375615, 0.5, 0),
    "nothing but free goods": (6, 0, 0, 1, 0, 0, 0, 0, 0),
    "infinite growth takes part in the median": (7, 10.75, 0, 1, 0.836779, 0, 0, 1, 0),
    "a single month has no variation": (8, 1.01, 0, 1, None, None, 0, 0, 0),
    "a month of returns": (9, 10, 0, 1, 1.561249, 0, 0.511860, 0, 0),
    "an infinite median becomes 0": (10, 5, 0, 1, 1.414214, 0, 0, 0, 0),
    "repeats count and nulls do not": (11, 8, 0, 1, 1.414214, 1.414214, 0, 0, 0),
}


@pytest.fixture(scope="module")
def sales(spark):
    return create_small_dataframe(spark, SALES, sales_schema())


@pytest.fixture(scope="module")
def built(sales):
    return {row[0]: row for row in sorted_rows(build_features(sales, CHECKED_FEATURES))}


@pytest.mark.parametrize("expected", EXPECTED.values(), ids=EXPECTED)
def test_features_match_hand_computed_values(built, expected):
    assert built[expected[0]] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("rule", "shops"),
    [
        (EligibilityRule(), [1, 2, 5, 6]),
        (EligibilityRule(0.9, 6.5), [1, 3, 6]),
        (EligibilityRule(1, 4), [1, 2, 4, 5, 6]),
    ],
)
def test_eligibility_thresholds_are_inclusive_and_accept_fractions(sales, rule, shops):
    renamed_df = sales.selectExpr("shop_id AS outlet", "year AS y", "month AS m")
    activity_df = compute_shop_activity(
        renamed_df, rule, SalesColumns(shop="outlet", year="y", month="m")
    )
    assert [row[0] for row in sorted_rows(activity_df.where("eligible"))] == shops
    assert [
        row[0]
        for row in sorted_rows(build_eligible_features(sales, rule).select("shop_id"))
    ] == shops


def test_rounding_matches_numpy(spark):
    values_df = spark.range(20_000).select((col("id") * 0.005).alias("value"))
    table = values_df.withColumn("rounded", round_scaled(col("value"), 2)).toArrow()
    assert np.array_equal(table["rounded"], np.round(table["value"].to_numpy(), 2))


def test_feature_plan_has_single_scan_and_no_python_udfs(spark, small_data):
    plan = physical_plan(build_eligible_features(Tables(spark, small_data).sales()))
    assert plan.count("FileScan") == 1 and "PushedFilters: [IsNotNull(shop_id)" in plan
    assert plan.count("Exchange") <= 3
    assert not any(
        operator in plan for operator in ("Join", "Python", "Arrow", "SinglePartition")
    )


def test_approx_distinct_product_count_is_within_tolerance(spark, medium_data):
    approx_pdf = (
        sales_queries.approx_monthly_assortment(spark, medium_data)
        .toArrow()
        .to_pandas()
    )
    exact_pdf = run_sql(MONTHLY_SALES, medium_data).to_pandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf, on=["shop_id", "year", "month", "monthly_sales_qty"], validate="1:1"
    )
    assert (
        len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
        and joined_pdf.monthly_unique_products.max() > 200
    )
    assert np.allclose(
        joined_pdf.approx_unique_products,
        joined_pdf.monthly_unique_products,
        rtol=0.05,
        atol=0,
    )


def test_high_cardinality_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    sales = spark.range(0, 60_000, 1, 1).selectExpr(
        "1 AS shop_id", "id AS product_id", "1 AS year", "1 AS month", "0D AS sales_qty"
    )
    [baseline], [duplicated] = (
        approx_monthly_sales(df).collect()
        for df in (sales, sales.union(sales).repartition(5))
    )
    assert baseline == duplicated and baseline.approx_unique_products == pytest.approx(
        60_000, rel=0.03
    )
