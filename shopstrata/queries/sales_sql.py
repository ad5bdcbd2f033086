"""DuckDB SQL equivalents of the queries in ``sales``."""

FINITE_QUANTITY = "CASE WHEN isfinite(sales_qty) THEN sales_qty END"
HAS_SHOP_AND_PERIOD = "shop_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL"
HAS_COMPLETE_KEY = f"{HAS_SHOP_AND_PERIOD} AND product_id IS NOT NULL"


def monthly_sales_sql(sales_query: str) -> str:
    return f"""
        SELECT shop_id, year, month,
            coalesce(sum({FINITE_QUANTITY}), 0) AS monthly_sales_qty,
            count(DISTINCT product_id) AS monthly_unique_products
        FROM ({sales_query}) WHERE {HAS_SHOP_AND_PERIOD} GROUP BY ALL"""


def latest_updates_sql(updates_query: str) -> str:
    return f"""
        SELECT * FROM ({updates_query}) WHERE {HAS_COMPLETE_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY shop_id, product_id, year, month ORDER BY received_at DESC, update_id DESC) = 1"""


def merged_sales_sql(updates_query: str) -> str:
    return f"""
        WITH winners AS ({latest_updates_sql(updates_query)})
        SELECT shop_id, product_id, year, month, {FINITE_QUANTITY} AS sales_qty, update_id FROM winners
        UNION ALL
        SELECT shop_id, product_id, year, month, {FINITE_QUANTITY}, NULL
        FROM shop_sales ANTI JOIN winners USING (shop_id, product_id, year, month)"""


MONTHLY_SALES = monthly_sales_sql("FROM shop_sales")
MERGED_SALES = merged_sales_sql("FROM sales_updates")

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 5) + "$"

CLASSIFIED_EXPORT_LINES = rf"""
    WITH records AS (SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM sales_export_lines),
    split AS (
        SELECT *, [regexp_extract(record, '{_CSV_RECORD_PATTERN}', 1), regexp_extract(record, '{_CSV_RECORD_PATTERN}', 2),
            regexp_extract(record, '{_CSV_RECORD_PATTERN}', 3), regexp_extract(record, '{_CSV_RECORD_PATTERN}', 4),
            regexp_extract(record, '{_CSV_RECORD_PATTERN}', 5)] AS raw
        FROM records),
    unquoted AS (SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS plain FROM split),
    nulled AS (SELECT *, [if(x IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, x) FOR x IN plain] AS f FROM unquoted)
    SELECT file_id, line_no, line_text, f[1] AS shop_id, f[2] AS product_id,
        if(regexp_full_match(f[3], ' *[+-]?\d+ *'), try_cast(f[3] AS INTEGER), NULL) AS year,
        if(regexp_full_match(f[4], ' *[+-]?\d+ *'), try_cast(f[4] AS INTEGER), NULL) AS month,
        if(regexp_full_match(f[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(f[5] AS DOUBLE), NULL)
            AS sales_qty,
        CASE WHEN line_no = 1 OR regexp_full_match(record, ' *') THEN 'skipped'
            WHEN NOT regexp_matches(record, '{_CSV_RECORD_PATTERN}') THEN 'shape'
            WHEN f[3] IS NOT NULL AND year IS NULL THEN 'year'
            WHEN f[4] IS NOT NULL AND month IS NULL THEN 'month'
            WHEN f[5] IS NOT NULL AND isfinite(sales_qty) IS NOT TRUE THEN 'sales_qty'
            ELSE 'loaded' END AS outcome
    FROM nulled"""

LOADED_EXPORT_LINES = f"""
    SELECT file_id, shop_id, product_id, year, month, sales_qty FROM ({CLASSIFIED_EXPORT_LINES}) WHERE outcome = 'loaded'"""

QUARANTINED_EXPORT_LINES = f"""
    SELECT file_id, line_no, outcome AS reason, line_text
    FROM ({CLASSIFIED_EXPORT_LINES}) WHERE outcome NOT IN ('loaded', 'skipped')"""

SALES_QUALITY = f"""
    SELECT year, month, (year IS NOT NULL AND month BETWEEN 1 AND 12) IS TRUE AS valid_period,
        count(*) AS row_count,
        count(DISTINCT shop_id) AS shops,
        count(*) - count(shop_id) AS null_shop_rows,
        count(*) - count(product_id) AS null_product_rows,
        count(*) - count({FINITE_QUANTITY}) AS missing_qty_rows,
        count(*) FILTER ({FINITE_QUANTITY} = 0) AS zero_qty_rows,
        count(*) FILTER ({FINITE_QUANTITY} < 0) AS negative_qty_rows,
        count(*) - count(DISTINCT [shop_id, product_id]) AS surplus_key_rows
    FROM shop_sales GROUP BY year, month"""

YEARLY_ACTIVITY = f"""
    SELECT shop_id, year, count(DISTINCT month) AS active_months FROM shop_sales WHERE {HAS_SHOP_AND_PERIOD} GROUP BY ALL"""

SHOP_ACTIVITY = f"""
    SELECT shop_id, count(*) AS active_years, sum(active_months)::BIGINT AS total_active_months,
        avg(active_months) AS avg_active_months_per_year,
        total_active_months >= 12 AND avg_active_months_per_year >= 6 AS eligible
    FROM ({YEARLY_ACTIVITY}) GROUP BY shop_id"""

ELIGIBLE_SHOPS = f"SELECT shop_id FROM ({SHOP_ACTIVITY}) WHERE eligible"

ELIGIBLE_SALES = f"""
    SELECT shop_id, product_id, year, month, {FINITE_QUANTITY} AS sales_qty
    FROM shop_sales WHERE shop_id IN ({ELIGIBLE_SHOPS})"""

ELIGIBILITY_FUNNEL = f"""
    SELECT (SELECT count(*) FROM shop_sales) AS input_rows,
        (SELECT count(*) FROM shop_sales WHERE NOT ({HAS_SHOP_AND_PERIOD})) AS null_key_rows,
        count(*) AS shops,
        count(*) FILTER (tenured AND regular) AS eligible_shops,
        count(*) FILTER (regular AND NOT tenured) AS failed_tenure_only,
        count(*) FILTER (tenured AND NOT regular) AS failed_activity_only,
        count(*) FILTER (NOT tenured AND NOT regular) AS failed_both,
        (SELECT count(*) FROM ({ELIGIBLE_SALES})) AS eligible_rows
    FROM (
        SELECT total_active_months >= 12 AS tenured, avg_active_months_per_year >= 6 AS regular
        FROM ({SHOP_ACTIVITY}))"""

ELIGIBILITY_BY_THRESHOLD = f"""
    WITH shops AS (
        SELECT count(*) AS months, count(*) / count(DISTINCT year) AS per_year, sum(monthly_sales_qty) AS quantity
        FROM ({MONTHLY_SALES}) GROUP BY shop_id),
    tenures AS (SELECT unnest([0.5, 1, 2, 3])::DOUBLE AS min_tenure_years),
    rules AS (SELECT min_tenure_years, unnest([3, 4.5, 6, 9])::DOUBLE AS min_avg_active_months FROM tenures)
    SELECT min_tenure_years, min_avg_active_months, count(months) AS eligible_shops,
        count(months) / nullif((SELECT count(*) FROM shops), 0) AS shop_share,
        coalesce(sum(quantity), 0) AS eligible_qty
    FROM rules LEFT JOIN shops ON months >= 12 * min_tenure_years AND per_year >= min_avg_active_months
    GROUP BY min_tenure_years, min_avg_active_months"""

MONTHLY_SALES_SHARES = f"""
    SELECT *, if(total_sales_qty > 0, monthly_sales_qty / total_sales_qty, 0) AS sales_probability
    FROM (SELECT *, sum(monthly_sales_qty) OVER (PARTITION BY shop_id) AS total_sales_qty FROM ({MONTHLY_SALES}))"""


def yearly_growth_sql(monthly_query: str) -> str:
    """Build the yearly growth query. IEEE division by zero already yields signed infinity, or NaN for 0 / 0."""
    return f"""
        SELECT shop_id, year, (row_number() OVER in_order)::INTEGER AS year_position,
            yearly_sales_qty, yearly_avg_unique_products,
            nullif(yearly_sales_qty / lag(yearly_sales_qty) OVER in_order - 1, 'NaN') AS yoy_sales_growth,
            nullif(yearly_avg_unique_products / lag(yearly_avg_unique_products) OVER in_order - 1, 'NaN')
                AS yoy_spread_growth
        FROM (
            SELECT shop_id, year, sum(monthly_sales_qty) AS yearly_sales_qty,
                avg(monthly_unique_products) AS yearly_avg_unique_products
            FROM ({monthly_query}) GROUP BY ALL)
        WINDOW in_order AS (PARTITION BY shop_id ORDER BY year)"""


YEARLY_GROWTH = yearly_growth_sql(MONTHLY_SALES)
