"""Standardize sales fact columns and aggregate sales into monthly and yearly series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from shopstrata.functions.months import (
    PRODUCT_YEAR_KEYS,
    SHOP_YEAR_KEYS,
    MONTH_SLOTS,
    add_month_slots,
    explode_months,
    array_over_slots,
    sum_over_slots,
)
from shopstrata.functions.scalars import (
    finite_or_null,
    finite_or_zero,
    finite_sum,
    growth_rate,
    safe_divide,
)
from shopstrata.operators.joins import build_hot_key_condition
from shopstrata.schema import (
    SALES_KEY,
    SHOP_ID,
    SHOP_MONTH,
    Schema,
    quoted,
    require_columns,
)
from shopstrata.sources.sizing import estimate_num_partitions

# A sketch of 2^13 hashes takes at most 128 kB and has a standard error of about 1%.
ASSORTMENT_SKETCH_BITS = 13

# Sample one in this many sales keys to detect large accounts.
ACCOUNT_SAMPLING = 64

# Flag column: true for exactly one row per sales key and false for the rest, or null for all rows of a hot key.
FIRST_ROW_FLAG = "_opens_key"


@dataclass(frozen=True)
class SalesColumns:
    """Column name mapping for a sales source. If ``date`` is set, year and month are derived from it."""

    shop: str = SHOP_ID
    product: str = "product_id"
    year: str = "year"
    month: str = "month"
    quantity: str = "sales_qty"
    date: str | None = None

    def schema(self, id_type: str = "bigint") -> Schema:
        period_schema = (
            {self.date: "date"} if self.date else {self.year: "int", self.month: "int"}
        )
        return {
            self.shop: id_type,
            self.product: id_type,
            **period_schema,
            self.quantity: "double",
        }

    def _period(self) -> list[str]:
        if self.date:
            return [
                f"year({quoted(self.date)}) AS year",
                f"month({quoted(self.date)}) AS month",
            ]
        return [f"{quoted(self.year)} AS year", f"{quoted(self.month)} AS month"]

    def periods(self, source_df: DataFrame) -> DataFrame:
        """Select ``shop_id, year, month``. The product and quantity columns are not required."""
        period_cols = [self.date] if self.date else [self.year, self.month]
        require_columns(source_df.columns, [self.shop, *period_cols], "the sales table")
        return source_df.selectExpr(
            f"{quoted(self.shop)} AS {SHOP_ID}", *self._period()
        )

    def standardize(self, source_df: DataFrame) -> DataFrame:
        """``shop_id, product_id, year, month, sales_qty`` of every row."""
        require_columns(source_df.columns, self.schema(), "the sales table")
        return source_df.selectExpr(
            f"{quoted(self.shop)} AS {SHOP_ID}",
            f"{quoted(self.product)} AS product_id",
            *self._period(),
            f"cast({quoted(self.quantity)} AS double) AS sales_qty",
        )


STANDARD_COLUMNS = SalesColumns()


def with_finite_quantity(sales: DataFrame) -> DataFrame:
    """Replace NaN and infinite quantities with null."""
    return sales.withColumn("sales_qty", finite_or_null(col("sales_qty")))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-null shop, year and month."""
    return sales.filter(" AND ".join(f"{name} IS NOT NULL" for name in SHOP_MONTH))


def group_by_product_year(slotted_df: DataFrame) -> GroupedData:
    """Group ``add_month_slots`` output by ``PRODUCT_YEAR_KEYS``, spreading even the largest account over all tasks.

    Large inputs are first repartitioned to bound the partition size. Only large accounts are then salted by product,
    so every other shop's year can be partially aggregated before the next shuffle.
    """
    num_partitions = estimate_num_partitions(slotted_df)
    if not num_partitions:
        return slotted_df.groupBy(*PRODUCT_YEAR_KEYS)
    is_large = build_hot_key_condition(
        slotted_df.filter(xxhash64(*SALES_KEY) % ACCOUNT_SAMPLING == 0), [SHOP_ID]
    )
    salted_df = slotted_df.withColumn(
        "_lane", when(is_large, F.hash("year", "product_id")).otherwise(0)
    )
    return salted_df.repartition(num_partitions, SHOP_ID, "_lane").groupBy(
        *PRODUCT_YEAR_KEYS, "_lane"
    )


def _aggregate_product_years(sales: DataFrame, restated: DataFrame | None) -> DataFrame:
    """Pivot monthly quantities by shop, product and year, using the layout described in ``functions.months``.

    ``quantity_<slot>`` is null if the product has no rows in that month. ``sales_rows`` is the input row count.
    """

    def select_quantities(df: DataFrame) -> DataFrame:
        return filter_dated_sales(df).select(
            *SALES_KEY, finite_or_zero(col("sales_qty")).alias("quantity")
        )

    df, total_sql = (
        select_quantities(sales),
        "sum(quantity) FILTER (WHERE slot = {slot})",
    )
    if restated is not None:
        flagged_df = select_quantities(restated).withColumn(
            "restates", col("product_id").isNotNull()
        )
        df = df.withColumn("restates", lit(False)).unionByName(flagged_df)
        total_sql = f"coalesce(sum(quantity) FILTER (WHERE restates AND slot = {{slot}}), {total_sql})"
    return group_by_product_year(add_month_slots(df)).agg(
        *(
            expr(f"{total_sql.format(slot=slot)} AS quantity_{slot}")
            for slot in MONTH_SLOTS
        ),
        count("*").alias("sales_rows"),
    )


def build_monthly_series(
    sales: DataFrame, restated: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales into monthly arrays by shop and year. ``restated`` rows replace all rows with the same key.

    The ``quantities`` and ``products`` arrays hold each month's total and exact distinct product count; a month
    without sales has a null quantity. ``active_months, sales_qty, unique_products`` are totals over the row's months,
    and ``sales_rows`` is its input row count. Input with a ``FIRST_ROW_FLAG`` column needs far less shuffling.
    """
    if restated is None and FIRST_ROW_FLAG in sales.columns:
        return _build_series_from_flags(sales)
    return _aggregate_series(
        _aggregate_product_years(sales, restated),
        "sum(quantity_{slot})",
        "count(quantity_{slot}, product_id)",
    )


def flag_first_row_per_key(sales: DataFrame) -> DataFrame:
    """Range-partition sales by key and add ``FIRST_ROW_FLAG``. Hot keys are salted and get a null flag."""
    is_hot = build_hot_key_condition(
        sales.sample(fraction=1 / ACCOUNT_SAMPLING, seed=0), SALES_KEY
    )
    salted_df = sales.withColumn("_lane", when(is_hot, spark_partition_id()))
    num_partitions = estimate_num_partitions(sales)
    keys = (*SALES_KEY, "_lane")
    partitioned_df = (
        salted_df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else salted_df.repartitionByRange(*keys)
    )
    is_first = row_number().over(Window.partitionBy(*keys).orderBy("sales_qty")) == 1
    return partitioned_df.withColumn(
        FIRST_ROW_FLAG, when(col("_lane").isNull(), is_first)
    ).drop("_lane")


def _build_series_from_flags(sales: DataFrame) -> DataFrame:
    """Build the series by counting first-row flags as distinct products, so flagged rows aggregate map-side."""
    df = filter_dated_sales(sales).select(
        *SALES_KEY, finite_or_zero(col("sales_qty")).alias("quantity"), FIRST_ROW_FLAG
    )
    flagged_df = df.filter(f"{FIRST_ROW_FLAG} IS NOT NULL").withColumn(
        "sales_rows", lit(1)
    )
    agg_exprs = (
        "sum(quantity) AS quantity",
        f"true AS {FIRST_ROW_FLAG}",
        "count(*) AS sales_rows",
    )
    hot_keys_df = (
        df.filter(f"{FIRST_ROW_FLAG} IS NULL")
        .groupBy(*SALES_KEY)
        .agg(*map(expr, agg_exprs))
    )
    product_count_sql = (
        f"count(product_id) FILTER (WHERE {FIRST_ROW_FLAG} AND slot = {{slot}})"
    )
    return _aggregate_series(
        add_month_slots(flagged_df.unionByName(hot_keys_df)),
        "sum(quantity) FILTER (WHERE slot = {slot})",
        product_count_sql,
    )


def _aggregate_series(
    df: DataFrame, quantity_sql: str, product_count_sql: str
) -> DataFrame:
    return df.groupBy(*SHOP_YEAR_KEYS).agg(
        array_over_slots(quantity_sql, "quantities"),
        array_over_slots(product_count_sql, "products"),
        sum_over_slots(f"int({quantity_sql} IS NOT NULL)", "active_months"),
        sum_over_slots(f"coalesce({quantity_sql}, 0D)", "sales_qty"),
        sum_over_slots(product_count_sql, "unique_products"),
        expr("sum(sales_rows) AS sales_rows"),
    )


def explode_monthly_series(series: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode a monthly series to one row per observed shop and month, keeping ``extra_cols``. Gaps are not filled."""
    monthly_df = explode_months(series, "quantities", "monthly_sales_qty")
    return monthly_df.selectExpr(
        *SHOP_MONTH,
        "monthly_sales_qty",
        "products[slot] AS monthly_unique_products",
        *extra_cols,
    )


def approx_monthly_sales(sales: DataFrame) -> DataFrame:
    """Compute the exact quantity and approximate distinct product count per shop and month in a single shuffle.

    Theta sketches are bounded and start as short lists, so a month with three products takes a few bytes and is exact.
    Unlike ``hll_sketch_agg``, they give an estimate that does not depend on row order or partitioning.
    """
    sketch = theta_sketch_agg("product_id", ASSORTMENT_SKETCH_BITS)
    return (
        filter_dated_sales(sales)
        .groupBy(*SHOP_MONTH)
        .agg(
            finite_sum(col("sales_qty")).alias("monthly_sales_qty"),
            theta_sketch_estimate(sketch).alias("approx_unique_products"),
        )
    )


def compute_sales_shares(series: DataFrame) -> DataFrame:
    """Return each month with the shop's lifetime ``total_sales_qty`` and the month's share, ``sales_probability``."""
    totals_df = series.withColumn(
        "total_sales_qty", F.sum("sales_qty").over(Window.partitionBy(SHOP_ID))
    )
    share = safe_divide(col("monthly_sales_qty"), col("total_sales_qty"))
    return explode_monthly_series(totals_df, "total_sales_qty").withColumn(
        "sales_probability", share
    )


def with_growth(series: DataFrame, shop_keys: Sequence[str] = (SHOP_ID,)) -> DataFrame:
    """Add ``year_position``, the yearly total quantity and the year's mean monthly distinct product count.

    Rows flagged ``opens_year`` also get growth rates relative to the shop's previous observed year, even after a gap.
    """
    window_spec = f"PARTITION BY {', '.join(shop_keys)} ORDER BY year"
    year_window = f"OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    yearly_df = series.selectExpr(
        "*",
        f"dense_rank() OVER ({window_spec}) AS year_position",
        f"NOT year <=> lag(year) OVER ({window_spec}) AS opens_year",
        f"sum(sales_qty) {year_window} AS yearly_sales_qty",
        f"sum(unique_products) {year_window} / sum(active_months) {year_window} AS yearly_avg_unique_products",
    )
    measures = {
        "yoy_sales_growth": "yearly_sales_qty",
        "yoy_spread_growth": "yearly_avg_unique_products",
    }
    lag_exprs = (
        f"if(opens_year, lag({name}) OVER ({window_spec}), NULL) AS previous_{name}"
        for name in measures.values()
    )
    rates = {
        rate_col: growth_rate(col(name), col(f"previous_{name}"))
        for rate_col, name in measures.items()
    }
    return yearly_df.selectExpr("*", *lag_exprs).withColumns(rates)


def compute_yearly_growth(series: DataFrame) -> DataFrame:
    """Return the ``with_growth`` metrics as one row per observed shop and year."""
    metric_cols = (
        "yearly_sales_qty",
        "yearly_avg_unique_products",
        "yoy_sales_growth",
        "yoy_spread_growth",
    )
    return (
        with_growth(series)
        .filter("opens_year")
        .select(SHOP_ID, "year", "year_position", *metric_cols)
    )
