"""Analyse purchases by shop segment. ``labels`` has one row per ``shop_id`` with a strategy's label column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit

from shopstrata.functions.scalars import cluster_label, finite_sum, safe_divide
from shopstrata.operators.joins import (
    lookup_join,
    checkpoint_with_size,
    build_key_filter,
)
from shopstrata.operators.ordering import top_n_per_group
from shopstrata.operators.sales import explode_monthly_series, build_monthly_series
from shopstrata.schema import LATENT, SHOP_ID


def compute_sales_trend(
    sales: DataFrame, labels: DataFrame, strategy: str = LATENT
) -> DataFrame:
    """Compute monthly active shops, volume, assortment and volume share per segment. Unlabelled shops are ``UNSCORED``.

    To avoid skew, labels are joined to the monthly series, where the largest account has no more rows than other shops.
    """
    label_expr = coalesce(cluster_label(col(strategy)), lit("UNSCORED")).alias(
        "cluster_label"
    )
    month_total = F.sum("sales_qty").over(Window.partitionBy("year", "month"))
    return (
        explode_monthly_series(
            build_monthly_series(sales).join(labels, SHOP_ID, "left"), strategy
        )
        .groupBy(strategy, "year", "month")
        .agg(
            count("*").alias("active_shops"),
            F.sum("monthly_sales_qty").alias("sales_qty"),
            avg("monthly_unique_products").alias("avg_unique_products"),
        )
        .select(
            label_expr,
            "*",
            safe_divide(col("sales_qty"), month_total).alias("qty_share"),
        )
        .drop(strategy)
    )


def get_top_products(
    sales: DataFrame, labels: DataFrame, limit: int, strategy: str = LATENT
) -> DataFrame:
    """Return each segment's top ``limit`` products by volume, with the share of its shops that buy them.

    Sales are aggregated before the join, so even the largest account has only one row per product.
    """
    products = (
        sales.filter("product_id IS NOT NULL")
        .groupBy(SHOP_ID, "product_id")
        .agg(finite_sum(col("sales_qty")).alias("sales_qty"))
        .join(labels, SHOP_ID)
        .groupBy(strategy, "product_id")
        .agg(F.sum("sales_qty").alias("sales_qty"), count("*").alias("buying_shops"))
    )
    return (
        top_n_per_group(
            products,
            [strategy],
            [desc("sales_qty"), "product_id"],
            limit,
            "product_rank",
        )
        .join(labels.groupBy(strategy).count(), strategy)
        .withColumn("reach", col("buying_shops") / col("count"))
        .select(
            strategy, "product_rank", "product_id", "sales_qty", "buying_shops", "reach"
        )
    )


def find_product_gaps(
    sales: DataFrame, labels: DataFrame, limit: int, strategy: str = LATENT
) -> DataFrame:
    """For each shop, find which of its segment's top ``limit`` products it has never bought, with their ``reach``."""
    top_products, size = checkpoint_with_size(
        get_top_products(sales, labels, limit, strategy).drop(
            "sales_qty", "buying_shops"
        )
    )
    purchases = build_key_filter(top_products.select("product_id").distinct())(
        sales
    ).select(SHOP_ID, "product_id")
    return (
        lookup_join(labels, top_products, [strategy], size=size)
        .join(purchases.distinct(), [SHOP_ID, "product_id"], "left_anti")
        .select(SHOP_ID, strategy, "product_rank", "product_id", "reach")
    )
