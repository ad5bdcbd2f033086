"""Data quality checks for sales facts and feature files, run before downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnan, posexplode, when

from shopstrata.functions.months import (
    SHOP_YEAR_KEYS,
    SLOT_MASK,
    add_month_slots,
    explode_months,
    array_over_slots,
)
from shopstrata.functions.scalars import finite_or_null
from shopstrata.functions.wide import (
    all_finite,
    assemble_vector,
    is_finite_vector,
    name_at,
)
from shopstrata.operators.sales import group_by_product_year, with_finite_quantity
from shopstrata.schema import FEATURES, SHOP_ID, require_columns


def _count_distinct_keys(sales: DataFrame) -> DataFrame:
    """Count ``shops`` and distinct ``keys`` per year and month, in stages so no task receives a whole month's rows."""
    yearly_counts = (
        group_by_product_year(add_month_slots(sales))
        .agg(expr(f"{SLOT_MASK} AS mask"))
        .groupBy(*SHOP_YEAR_KEYS)
        .agg(array_over_slots("sum(getbit(mask, {slot}))", "products"))
        .groupBy("year", "first_month")
        .agg(
            array_over_slots("nullif(sum(products[{slot}]), 0)", "pairs"),
            array_over_slots(
                "count(shop_id) FILTER (WHERE products[{slot}] > 0)", "shops"
            ),
        )
    )
    return explode_months(yearly_counts, "pairs", "keys").selectExpr(
        "year", "month", "shops[slot] AS shops", "keys"
    )


def compute_sales_quality(sales: DataFrame) -> DataFrame:
    """Count missing values, zero quantities (free goods), negative quantities (returns) and duplicate keys per period.

    Rows are grouped by year and month; a null year or month forms its own group.
    """
    checks = {
        "null_shop_rows": "shop_id IS NULL",
        "null_product_rows": "product_id IS NULL",
        "missing_qty_rows": "sales_qty IS NULL",
        "zero_qty_rows": "sales_qty = 0",
        "negative_qty_rows": "sales_qty < 0",
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}") for name, condition in checks.items()
    )
    row_counts = (
        with_finite_quantity(sales)
        .groupBy("year", "month")
        .agg(count("*").alias("row_count"), *count_exprs)
    )
    return (
        row_counts.unionByName(_count_distinct_keys(sales), allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "shops", "keys", *checks)
            )
        )
        .selectExpr(
            "year",
            "month",
            "year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12 AS valid_period",
            "row_count",
            "shops",
            *checks,
            "row_count - keys AS surplus_key_rows",
        )
    )


def filter_valid_shops(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the shops that are valid model input, meaning all their features are finite."""
    require_columns(features.columns, [SHOP_ID, *feature_names], "the feature table")
    return features.filter(all_finite(feature_names))


def filter_invalid_shops(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the full rows of shops that model jobs reject for a null or non-finite feature."""
    require_columns(features.columns, [SHOP_ID, *feature_names], "the feature table")
    return features.filter(~all_finite(feature_names))


def find_invalid_feature_values(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per null, NaN or infinite value, with the non-feature columns, ``feature`` and ``problem``."""
    id_columns = [column for column in features.columns if column not in feature_names]
    value = col("value")
    problem = (
        when(value.isNull(), "null").when(isnan(value), "nan").otherwise("infinite")
    )
    return (
        filter_invalid_shops(features, feature_names)
        .select(
            *id_columns,
            posexplode(assemble_vector(feature_names)).alias("place", "value"),
        )
        .filter(finite_or_null(value).isNull())
        .select(
            *id_columns,
            name_at(feature_names, col("place")).alias("feature"),
            problem.alias("problem"),
        )
    )


def select_valid_vectors(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Select ``shop_id, vector`` for shops whose array has exactly ``dimensions`` elements, all finite."""
    vector = col(column).cast("array<double>").alias("vector")
    return df.filter(is_finite_vector(column, dimensions)).select(SHOP_ID, vector)
