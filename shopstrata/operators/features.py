"""Compute the 29 behavioural features of a shop: seasonality, variation, entropy and growth.

The monthly series is shuffled by shop once, with one row per year, and only then exploded into months. Eligibility
comes from the same aggregation as the features, so the sales are scanned once and never joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, stddev_samp, transform

from shopstrata.functions.scalars import (
    entropy_term,
    finite_or_zero,
    safe_divide,
    round_scaled,
)
from shopstrata.functions.wide import vector_element_exprs
from shopstrata.operators.eligibility import DEFAULT_RULE, EligibilityRule
from shopstrata.operators.sales import (
    explode_monthly_series,
    build_monthly_series,
    with_growth,
)
from shopstrata.schema import (
    CALENDAR_MONTHS,
    ENTROPY,
    FEATURES,
    GROWTH,
    SEASONALITY,
    SHOP_ID,
    VARIATION,
)
from shopstrata.sources.sizing import repartition_by_size

SEASONAL_DECIMALS = 2

_MEASURES = ("monthly_sales_qty", "monthly_unique_products")
_ACTIVITY_COLUMNS = ("active_years", "total_active_months", "total_sales_rows")

# Window aggregates computed over all of a shop's years and attached to each of its monthly rows.
_LIFETIME_AGGREGATES = {
    "active_years": "max(year_position)",
    "total_sales_qty": "sum(sales_qty)",
    "total_sales_rows": "sum(sales_rows)",
    "extra_months": "collect_set(nullif(first_month, 1))",
    "median_yoy_sales_growth": "median(yoy_sales_growth)",
    "median_yoy_spread_growth": "median(yoy_spread_growth)",
}


def _build_monthly_rows_with_totals(
    series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode the series into monthly rows with the lifetime aggregates attached.

    Sorting fixes the order of all downstream sums, so identical histories produce bit-identical features.
    """
    sorted_series = series.sortWithinPartitions(*keys, "year", "first_month")
    lifetime_exprs = (
        f"{expr} OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, expr in _LIFETIME_AGGREGATES.items()
    )
    return explode_monthly_series(
        with_growth(sorted_series, keys).selectExpr("*", *lifetime_exprs),
        *keys[1:],
        *_LIFETIME_AGGREGATES,
    )


def _seasonality_expr() -> Column:
    """Build an array of each calendar month's mean over the years with data for it, or 0 if there are none."""
    means = (
        f"avg({measure}) FILTER (WHERE month = {month})"
        for measure in _MEASURES
        for month in CALENDAR_MONTHS
    )
    filled_means = F.expr(
        f"array({', '.join(f'coalesce({mean}, 0D)' for mean in means)})"
    )
    return transform(
        filled_means, lambda mean: round_scaled(mean, SEASONAL_DECIMALS)
    ).alias("seasonality")


def _variation_expr(measure: str) -> Column:
    """Compute the sample coefficient of variation: 0 unless the mean is positive, otherwise null for a single month."""
    return safe_divide(stddev_samp(measure), avg(measure)).alias(f"cv_{measure}")


def _entropy_expr() -> Column:
    """Compute entropy over all observed months. It is normalised by distinct month numbers only, so it can exceed 1."""
    share = safe_divide(col("monthly_sales_qty"), col("total_sales_qty"))
    calendar_months = (
        "bit_count(bit_or(if(month BETWEEN 1 AND 12, shiftleft(1, month), 0)))"
    )
    normaliser = F.expr(f"ln({calendar_months} + max(size(extra_months)))")
    return safe_divide(F.sum(entropy_term(share)), normaliser).alias(
        "monthly_sales_entropy"
    )


def _aggregate_profiles(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate profiles by ``keys``. ``series`` must be partitioned by shop ID, which is the first key."""
    profiles = (
        _build_monthly_rows_with_totals(series, keys)
        .groupBy(*keys)
        .agg(
            _seasonality_expr(),
            *map(_variation_expr, _MEASURES),
            _entropy_expr(),
            # Infinite growth is included in the median; only an infinite or missing median becomes 0.
            *(finite_or_zero(F.max(name)).alias(name) for name in GROWTH),
            F.expr("max(active_years) AS active_years"),
            F.expr("count(*) AS total_active_months"),
            F.expr("max(total_sales_rows) AS total_sales_rows"),
        )
    )
    seasonality = vector_element_exprs("seasonality", SEASONALITY)
    return profiles.selectExpr(
        *keys, *seasonality, *VARIATION, *ENTROPY, *GROWTH, *_ACTIVITY_COLUMNS
    )


def build_shop_profiles(series: DataFrame) -> DataFrame:
    """Build one row per shop: the 29 features, ``active_years``, ``total_active_months`` and ``total_sales_rows``."""
    return _aggregate_profiles(repartition_by_size(series, SHOP_ID), [SHOP_ID])


def build_features(
    sales: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the requested features for every shop, regardless of history length. Other features are not computed."""
    return build_shop_profiles(build_monthly_series(sales)).selectExpr(
        SHOP_ID, *feature_names
    )


def build_eligible_features(
    sales: DataFrame,
    rule: EligibilityRule = DEFAULT_RULE,
    restated: DataFrame | None = None,
) -> DataFrame:
    """Build the 29 features for eligible shops. Any ``restated`` rows replace all sales rows with the same key."""
    return (
        build_shop_profiles(build_monthly_series(sales, restated))
        .filter(rule.met())
        .selectExpr(SHOP_ID, *FEATURES)
    )


def build_year_end_features(
    sales: DataFrame, years: Sequence[int], rule: EligibilityRule = DEFAULT_RULE
) -> DataFrame:
    """Build point-in-time features for eligible shops at the end of each given year, keyed by ``as_of_year``.

    Yearly rows are replicated per snapshot after the shuffle, so multiple snapshots shuffle no more data than one.
    """
    snapshots = (
        repartition_by_size(
            build_monthly_series(sales.filter(col("year") <= max(years, default=None))),
            SHOP_ID,
        )
        .withColumn("as_of_year", explode(lit(list(years)).cast("array<int>")))
        .filter("year <= as_of_year")
    )
    profiles = _aggregate_profiles(snapshots, [SHOP_ID, "as_of_year"])
    return profiles.filter(rule.met()).selectExpr("as_of_year", SHOP_ID, *FEATURES)
