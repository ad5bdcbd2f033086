"""Determine which shops have a sales history long and regular enough for segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lag,
    row_number,
    try_divide,
    when,
)

from shopstrata.functions.months import SHOP_YEAR_KEYS, SLOT_MASK, add_month_slots
from shopstrata.functions.scalars import finite_sum
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.sales import (
    STANDARD_COLUMNS,
    SalesColumns,
    filter_dated_sales,
    with_finite_quantity,
)
from shopstrata.schema import SHOP_ID, SHOP_MONTH


@dataclass(frozen=True)
class EligibilityRule:
    """Inclusive thresholds on the columns ``total_active_months`` and ``active_years``.

    Tenure is the number of months with sales divided by 12, not the time since the first sale.
    """

    min_tenure_years: float = 1.0
    min_avg_active_months: float = 6.0

    def tenured(self) -> Column:
        return F.expr(f"total_active_months >= 12 * double({self.min_tenure_years})")

    def regular(self) -> Column:
        return F.expr(
            f"try_divide(total_active_months, active_years) >= double({self.min_avg_active_months})"
        )

    def met(self) -> Column:
        return self.tenured() & self.regular()


DEFAULT_RULE = EligibilityRule()


def get_active_periods(sales: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each shop's active months as a bitmask of month slots (``mask``) per year.

    A month is active if it has any row, regardless of product or quantity. Extra ``aggregates`` use the same grouping.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        add_month_slots(sales)
        .groupBy(*SHOP_YEAR_KEYS)
        .agg(F.expr(f"{SLOT_MASK} AS mask"), *agg_exprs)
    )


def _aggregate_by_year(
    periods: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Count active months per shop and year. A null year or month never counts as active.

    The result is partitioned by shop, so per-shop totals need no further shuffle.
    """
    months = F.expr(
        "sum(bit_count(mask)) FILTER (WHERE year IS NOT NULL AND first_month IS NOT NULL) AS active_months"
    )
    sums = (F.sum(name).alias(name) for name in sum_columns)
    return periods.repartition(SHOP_ID).groupBy(SHOP_ID, "year").agg(months, *sums)


def compute_yearly_activity(
    sales: DataFrame, columns: SalesColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute ``active_months`` per shop and observed year."""
    return _aggregate_by_year(
        get_active_periods(filter_dated_sales(columns.periods(sales)))
    )


def _aggregate_activity(sales: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``active_years``, ``total_active_months`` and the sum of each of the ``aggregates`` per shop."""
    return (
        _aggregate_by_year(get_active_periods(sales, **aggregates), list(aggregates))
        .groupBy(SHOP_ID)
        .agg(
            count("active_months").alias("active_years"),
            F.sum("active_months").alias("total_active_months"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )


def compute_shop_activity(
    sales: DataFrame,
    rule: EligibilityRule = DEFAULT_RULE,
    columns: SalesColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Compute each shop's tenure, regularity and eligibility flag."""
    return _aggregate_activity(filter_dated_sales(columns.periods(sales))).withColumns(
        {
            "avg_active_months_per_year": try_divide(
                "total_active_months", "active_years"
            ),
            "eligible": rule.met(),
        }
    )


def get_eligible_shops(
    sales: DataFrame,
    rule: EligibilityRule = DEFAULT_RULE,
    columns: SalesColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return the IDs of the eligible shops."""
    return (
        compute_shop_activity(sales, rule, columns).filter("eligible").select(SHOP_ID)
    )


def filter_eligible_sales(
    sales: DataFrame, rule: EligibilityRule = DEFAULT_RULE
) -> DataFrame:
    """Return all sales rows of eligible shops, including duplicates."""
    return with_finite_quantity(
        lookup_join(sales, get_eligible_shops(sales, rule), [SHOP_ID], "left_semi")
    )


def eligibility_funnel(
    sales: DataFrame, rule: EligibilityRule = DEFAULT_RULE
) -> DataFrame:
    """Return a one-row summary of eligible counts and exclusions by reason, scanning the sales once."""
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in SHOP_MONTH))
    is_shop = col(SHOP_ID).isNotNull() & (col("active_years") > 0)
    tenured, regular = rule.tenured(), rule.regular()
    funnel = _aggregate_activity(
        sales, rows=count("*"), null_key_rows=count_if(has_null_key)
    ).agg(
        F.sum("rows").alias("input_rows"),
        F.sum("null_key_rows").alias("null_key_rows"),
        count_if(is_shop).alias("shops"),
        count_if(is_shop & tenured & regular).alias("eligible_shops"),
        count_if(is_shop & ~tenured & regular).alias("failed_tenure_only"),
        count_if(is_shop & tenured & ~regular).alias("failed_activity_only"),
        count_if(is_shop & ~tenured & ~regular).alias("failed_both"),
        F.sum(when(is_shop & tenured & regular, col("rows"))).alias("eligible_rows"),
    )
    return funnel.fillna(0)


def sweep_thresholds(sales: DataFrame, rules: Sequence[EligibilityRule]) -> DataFrame:
    """Compute the eligible shop count and sales volume for each rule, evaluating all rules in one aggregation."""
    rule_flags = {f"met_{index}": rule.met() for index, rule in enumerate(rules)}
    outcome_exprs = (
        f"""struct(
            double({rule.min_tenure_years}) AS min_tenure_years,
            double({rule.min_avg_active_months}) AS min_avg_active_months,
            count_if({flag}) AS eligible_shops,
            try_divide(count_if({flag}), count(*)) AS shop_share,
            coalesce(sum(quantity) FILTER (WHERE {flag}), 0D) AS eligible_qty)"""
        for flag, rule in zip(rule_flags, rules, strict=True)
    )
    shops = _aggregate_activity(
        filter_dated_sales(sales), quantity=finite_sum(col("sales_qty"))
    ).withColumns(rule_flags)
    return shops.selectExpr(f"array({', '.join(outcome_exprs)}) AS outcomes").select(
        inline("outcomes")
    )


def filter_new_periods(
    observed_periods: DataFrame, known_periods: DataFrame
) -> DataFrame:
    """Return rows whose ``shop_id, year, month`` is not in ``known_periods``, a result of ``get_active_periods``."""
    joined = add_month_slots(observed_periods).join(
        known_periods, list(SHOP_YEAR_KEYS), "left"
    )
    return joined.filter("mask IS NULL OR getbit(mask, slot) = 0").select(
        *observed_periods.columns
    )


def detect_eligibility_changes(
    known_periods: DataFrame,
    new_periods: DataFrame,
    rule: EligibilityRule = DEFAULT_RULE,
) -> DataFrame:
    """Return a change event for each time a shop gained or lost eligibility.

    ``known_periods``, a result of ``get_active_periods``, is the baseline and emits no events. ``new_periods`` has one
    row per additional ``shop_id, year, month``, with its arrival time in ``received_at``.
    """
    baseline = known_periods.selectExpr(SHOP_ID, "year", "bit_count(mask) AS months")
    updates = new_periods.selectExpr(SHOP_ID, "year", "1 AS months", "received_at")
    is_first_in_year = (
        row_number().over(Window.partitionBy(SHOP_ID, "year").orderBy("received_at"))
        == 1
    )
    increments = (
        baseline.unionByName(updates, allowMissingColumns=True)
        .repartition(SHOP_ID)
        .withColumn("opens_year", is_first_in_year)
        .groupBy(SHOP_ID, "received_at")
        .agg(F.sum("months").alias("months"), count_if("opens_year").alias("years"))
    )
    shop_window = Window.partitionBy(SHOP_ID).orderBy("received_at")
    return (
        increments.withColumn("total_active_months", F.sum("months").over(shop_window))
        .withColumn("active_years", F.sum("years").over(shop_window))
        .withColumn("eligible", rule.met())
        .withColumn("was_eligible", lag("eligible", default=False).over(shop_window))
        .filter("received_at IS NOT NULL AND eligible != was_eligible")
        .withColumn("change_no", row_number().over(shop_window))
        .select(
            SHOP_ID,
            "change_no",
            "received_at",
            "eligible",
            "total_active_months",
            "active_years",
        )
    )
