"""DuckDB SQL equivalents of the queries in ``features``."""

from collections.abc import Sequence

from shopstrata.queries.sales_sql import (
    HAS_COMPLETE_KEY,
    MERGED_SALES,
    merged_sales_sql,
    monthly_sales_sql,
    yearly_growth_sql,
)
from shopstrata.schema import (
    CALENDAR_MONTHS,
    ENTROPY,
    FEATURES,
    GROWTH,
    SEASONALITY,
    VARIATION,
)


def build_features_sql(
    sales_sql: str, feature_names: Sequence[str] = FEATURES, condition: str = "true"
) -> str:
    measures = ("sales_qty", "unique_products")
    seasonality_exprs = (
        f"coalesce(round_even(avg(monthly_{measure}) FILTER (month = {month}) * 100, 0) / 100, 0)"
        f" AS avg_{measure}_month_{month}"
        for measure in measures
        for month in CALENDAR_MONTHS
    )
    variation_exprs = (
        f"if(avg(monthly_{measure}) > 0, stddev_samp(monthly_{measure}) / avg(monthly_{measure}), 0)"
        f" AS cv_monthly_{measure}"
        for measure in measures
    )
    growth_exprs = (
        f"if(isfinite(median({name})), median({name}), 0) AS median_{name}"
        for name in ("yoy_sales_growth", "yoy_spread_growth")
    )
    return f"""
        WITH monthly AS ({monthly_sales_sql(sales_sql)}),
        totals AS (SELECT *, sum(monthly_sales_qty) OVER (PARTITION BY shop_id) AS total FROM monthly),
        shares AS (SELECT *, if(total > 0 AND monthly_sales_qty > 0, monthly_sales_qty / total, 1) AS p FROM totals),
        by_month AS (
            SELECT shop_id, count(*) AS months, count(DISTINCT year) AS years, {", ".join([*seasonality_exprs, *variation_exprs])},
                if(count(DISTINCT month) > 1, sum(-p * ln(p)) / ln(count(DISTINCT month)), 0) AS monthly_sales_entropy
            FROM shares GROUP BY shop_id),
        by_year AS (SELECT shop_id, {", ".join(growth_exprs)} FROM ({yearly_growth_sql("FROM monthly")}) GROUP BY shop_id)
        SELECT shop_id, {", ".join(feature_names)} FROM by_month JOIN by_year USING (shop_id) WHERE {condition}"""


def eligible_features_sql(sales_sql: str) -> str:
    return build_features_sql(
        sales_sql, condition="months >= 12 AND months >= 6 * years"
    )


def unpivot_features_sql(table: str) -> str:
    """Build SQL that unpivots the features into ``feature, feature_no, value`` rows, keeping all other columns."""
    return f"""
        SELECT * EXCLUDE ({", ".join(FEATURES)}), unnest({list(FEATURES)}) AS feature,
            unnest(range(1, {len(FEATURES) + 1}))::INTEGER AS feature_no, unnest([{", ".join(FEATURES)}]) AS value
        FROM {table}"""


def finite_values_sql(table: str) -> str:
    return f"SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM ({unpivot_features_sql(table)})"


def _padded_feature_values_sql(table: str) -> str:
    """Build SQL that adds a null row before unpivoting, so every feature is reported even if the table is empty."""
    return finite_values_sql(f"(FROM {table} UNION ALL BY NAME SELECT NULL AS shop_id)")


def pivot_features_sql(values_sql: str) -> str:
    columns = (f"max(value) FILTER (feature = '{name}') AS {name}" for name in FEATURES)
    return f"SELECT shop_id, {', '.join(columns)} FROM ({values_sql}) GROUP BY shop_id"


INTERQUARTILE_RANGE = (
    "coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1)"
)

ELIGIBLE_FEATURES = eligible_features_sql("FROM shop_sales")
ALL_SHOP_FEATURES = build_features_sql("FROM shop_sales")
SEASONALITY_FEATURES = build_features_sql("FROM shop_sales", SEASONALITY)
VARIATION_FEATURES = build_features_sql("FROM shop_sales", VARIATION)
ENTROPY_FEATURE = build_features_sql("FROM shop_sales", ENTROPY)
GROWTH_FEATURES = build_features_sql("FROM shop_sales", GROWTH)
UPDATED_FEATURES = eligible_features_sql(MERGED_SALES)
FEATURES_AT_CUTOFF = eligible_features_sql(
    merged_sales_sql("FROM sales_updates WHERE received_at < TIMESTAMP '2025-03-01'")
)

CUSTOMER_FEATURES = eligible_features_sql("""
    SELECT o_custkey AS shop_id, l_partkey AS product_id, year(l_shipdate) AS year, month(l_shipdate) AS month,
        l_quantity AS sales_qty
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey""")

_SALES_PER_SNAPSHOT = """
    SELECT {'shop': shop_id, 'year': as_of_year} AS shop_id, product_id, year, month, sales_qty
    FROM shop_sales
    JOIN (SELECT DISTINCT year AS as_of_year FROM shop_sales WHERE shop_id IS NOT NULL AND month IS NOT NULL)
        ON year <= as_of_year
    WHERE shop_sales.shop_id IS NOT NULL"""

YEAR_END_FEATURES = f"""
    SELECT snapshot.shop_id.year AS as_of_year, snapshot.shop_id.shop AS shop_id, * EXCLUDE (shop_id)
    FROM ({eligible_features_sql(_SALES_PER_SNAPSHOT)}) AS snapshot"""

FEATURE_CHANGES = f"""
    SELECT shop_id,
        CASE WHEN earlier.shop_id IS NULL THEN 'insert' WHEN later.shop_id IS NULL THEN 'delete' ELSE 'update' END
            AS action,
        later.* EXCLUDE (shop_id)
    FROM (SELECT shop_id FROM ({ELIGIBLE_FEATURES})) AS earlier FULL JOIN ({UPDATED_FEATURES}) AS later USING (shop_id)
    WHERE shop_id IN (SELECT shop_id FROM sales_updates WHERE {HAS_COMPLETE_KEY})"""

FEATURE_PROBLEMS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, shop_id, feature,
        CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE 'infinite' END AS problem
    FROM ({unpivot_features_sql(source)}) WHERE isfinite(value) IS NOT TRUE"""
    for source in ("shop_features", "scoring_features")
)

SCALER_STATISTICS = f"""
    SELECT feature, feature_no, count(value) AS value_count, median(value) AS center, {INTERQUARTILE_RANGE} AS scale
    FROM ({_padded_feature_values_sql("shop_features")}) GROUP BY ALL"""


def scaled_values_sql(table: str) -> str:
    return f"""
        SELECT shop_id, feature, stored_scaler.feature_no, (value - center) / scale AS value
        FROM ({finite_values_sql(table)}) JOIN stored_scaler USING (feature)"""


SCALED_FEATURES = pivot_features_sql(scaled_values_sql("scoring_features"))

FEATURE_DRIFT = f"""
    WITH train AS ({_padded_feature_values_sql("shop_features")}), score AS ({_padded_feature_values_sql("scoring_features")}),
    earlier AS (
        SELECT feature, count(value) AS train_count, median(value) AS train_median, {INTERQUARTILE_RANGE} AS spread
        FROM train GROUP BY ALL),
    later AS (SELECT feature, count(value) AS score_count, median(value) AS score_median FROM score GROUP BY ALL),
    steps AS (
        SELECT feature, sum(trains) OVER ascending AS train_upto, sum(1 - trains) OVER ascending AS score_upto
        FROM (SELECT feature, value, 1 AS trains FROM train UNION ALL SELECT feature, value, 0 FROM score)
        WHERE value IS NOT NULL WINDOW ascending AS (PARTITION BY feature ORDER BY value))
    SELECT feature, train_count, score_count, train_median, score_median,
        (score_median - train_median) / spread AS median_shift,
        max(abs(train_upto / nullif(train_count, 0) - score_upto / nullif(score_count, 0))) AS ks_distance
    FROM earlier JOIN later USING (feature) LEFT JOIN steps USING (feature) GROUP BY ALL"""
