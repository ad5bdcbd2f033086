"""DuckDB SQL equivalents of the queries in ``reports``."""

from shopstrata.queries.features_sql import INTERQUARTILE_RANGE, finite_values_sql
from shopstrata.queries.sales_sql import FINITE_QUANTITY, MONTHLY_SALES
from shopstrata.schema import ASSIGNMENT, FEATURES

_FINITE_FEATURES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in FEATURES
)

_RUN_CTES = f"""
    WITH runs AS (SELECT DISTINCT * FROM segment_history),
    latest AS (FROM runs WHERE run_date = (SELECT max(run_date) FROM runs)),
    labels AS (
        SELECT shop_id, run_date, 'latent_cluster' AS cluster_type, latent_cluster AS cluster,
            latent_cluster_strength AS strength FROM runs
        UNION ALL SELECT shop_id, run_date, 'raw_cluster', raw_cluster, raw_cluster_strength FROM runs),
    latest_labels AS (FROM labels WHERE run_date = (SELECT max(run_date) FROM runs)),
    sizes AS (SELECT run_date, cluster_type, cluster, count(*) AS cluster_size FROM labels GROUP BY ALL),
    calendar AS (
        SELECT run_date, row_number() OVER by_date AS run_no,
            lag(run_date) OVER by_date AS previous_run_date, lead(run_date) OVER by_date AS next_run_date
        FROM (SELECT DISTINCT run_date FROM runs) WINDOW by_date AS (ORDER BY run_date)),
    moves AS (
        SELECT run_date, previous_run_date, cluster_type, shop_id, from_cluster, cluster AS to_cluster
        FROM labels
        FULL JOIN (
            SELECT shop_id, next_run_date AS run_date, cluster_type, cluster AS from_cluster
            FROM labels JOIN calendar USING (run_date)) USING (shop_id, run_date, cluster_type)
        JOIN calendar USING (run_date)
        WHERE previous_run_date IS NOT NULL),
    finite_features AS (SELECT shop_id, {_FINITE_FEATURES} FROM scoring_features)"""


def _cluster_label_sql(cluster_col: str, null_label: str = "") -> str:
    return f"if({cluster_col} IS NULL, '{null_label}', if({cluster_col} = -1, 'NOISE (-1)', 'CLUSTER ' || {cluster_col}))"


CURRENT_SEGMENTS = f"""{_RUN_CTES}
    SELECT shop_id, run_date, model_version, {", ".join(ASSIGNMENT)},
        min(run_date) OVER shop AS first_run_date, count(*) OVER shop AS runs,
        run_date = max(run_date) OVER () AS in_latest_run
    FROM runs WINDOW shop AS (PARTITION BY shop_id) QUALIFY run_date = max(run_date) OVER shop"""

PUBLISHED_PREDICTIONS = f"""{_RUN_CTES}
    SELECT finite_features.*, {", ".join(ASSIGNMENT)} FROM finite_features LEFT JOIN latest USING (shop_id)"""

_STATISTICS = ", ".join(
    f"avg({name}) AS {name}_mean, median({name}) AS {name}_median, stddev_samp({name}) AS {name}_std"
    for name in FEATURES
)

SEGMENT_INSIGHTS = f"""{_RUN_CTES}
    SELECT if(cluster_type = 'latent_cluster', cluster, NULL) AS latent_cluster, {_STATISTICS},
        {_cluster_label_sql("cluster")} AS cluster_label, cluster_type, count(*) AS cluster_size,
        if(cluster_type = 'raw_cluster', cluster, NULL) AS raw_cluster
    FROM finite_features JOIN latest_labels USING (shop_id) GROUP BY cluster_type, cluster"""

SEGMENT_SIGNATURES = f"""{_RUN_CTES},
    population AS (FROM ({finite_values_sql("scoring_features")}) JOIN latest USING (shop_id) WHERE value IS NOT NULL),
    overall AS (
        SELECT feature, median(value) AS overall_median, {INTERQUARTILE_RANGE} AS spread FROM population GROUP BY ALL),
    lifts AS (
        SELECT *, (cluster_median - overall_median) / spread AS lift
        FROM (SELECT latent_cluster, feature, feature_no, median(value) AS cluster_median FROM population GROUP BY ALL)
        JOIN overall USING (feature))
    SELECT latent_cluster,
        (row_number() OVER (PARTITION BY latent_cluster ORDER BY round(abs(lift), 6) DESC, feature_no))::INTEGER
            AS feature_rank,
        feature, cluster_median, overall_median, lift
    FROM lifts QUALIFY feature_rank <= 5"""

STRATEGY_COMPARISON = f"""{_RUN_CTES}
    SELECT run_date, cluster_type, sum(cluster_size)::BIGINT AS shops,
        coalesce(sum(cluster_size) FILTER (cluster = -1), 0)::BIGINT AS noise_shops, noise_shops / shops AS noise_ratio,
        count(*) FILTER (cluster >= 0) AS clusters, min(cluster_size) FILTER (cluster >= 0) AS smallest_size,
        median(cluster_size) FILTER (cluster >= 0) AS median_size,
        max(cluster_size) FILTER (cluster >= 0) AS largest_size
    FROM sizes GROUP BY run_date, cluster_type"""

SEGMENT_SIZES = f"""{_RUN_CTES}
    SELECT run_date, cluster_type, cluster, {_cluster_label_sql("cluster")} AS cluster_label, count(*) AS cluster_size,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, cluster_type) AS shop_share,
        avg(strength) AS mean_strength, median(strength) AS median_strength
    FROM labels GROUP BY run_date, cluster_type, cluster"""

STRATEGY_CROSSTAB = f"""{_RUN_CTES}
    SELECT run_date, latent_cluster, raw_cluster, count(*) AS shops,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, latent_cluster) AS share_of_latent,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, raw_cluster) AS share_of_raw
    FROM runs GROUP BY run_date, latent_cluster, raw_cluster"""

STRENGTH_HISTOGRAM = f"""{_RUN_CTES}
    SELECT cluster_type, cluster, bin, count(*) FILTER (own_bin = bin) AS shops,
        count(*) FILTER (own_bin <= bin) / count(*) AS cumulative_share
    FROM (
        SELECT *, least(floor(strength * 10), 9) AS own_bin, unnest(range(10))::INTEGER AS bin
        FROM latest_labels WHERE cluster >= 0)
    GROUP BY ALL"""

SEGMENT_EXEMPLARS = f"""{_RUN_CTES}
    SELECT cluster_type, cluster,
        (row_number() OVER (PARTITION BY cluster_type, cluster ORDER BY strength DESC, shop_id))::INTEGER
            AS exemplar_rank,
        shop_id, strength
    FROM latest_labels WHERE cluster >= 0 QUALIFY exemplar_rank <= 10"""

SEGMENT_SALES_TREND = f"""{_RUN_CTES},
    trend AS (
        SELECT {_cluster_label_sql("latent_cluster", "UNSCORED")} AS cluster_label, year, month, count(*) AS active_shops,
            sum(monthly_sales_qty) AS sales_qty, avg(monthly_unique_products) AS avg_unique_products
        FROM ({MONTHLY_SALES}) LEFT JOIN latest USING (shop_id) GROUP BY ALL)
    SELECT *, if(sum(sales_qty) OVER period > 0, sales_qty / sum(sales_qty) OVER period, 0) AS qty_share
    FROM trend WINDOW period AS (PARTITION BY year, month)"""

SEGMENT_TOP_PRODUCTS = f"""{_RUN_CTES},
    bought AS (
        SELECT latent_cluster, product_id, coalesce(sum({FINITE_QUANTITY}), 0) AS quantity,
            count(DISTINCT shop_id) AS buying_shops
        FROM shop_sales JOIN latest USING (shop_id) WHERE product_id IS NOT NULL GROUP BY ALL)
    SELECT latent_cluster,
        (row_number() OVER (PARTITION BY latent_cluster ORDER BY quantity DESC, product_id))::INTEGER AS product_rank,
        product_id, quantity AS sales_qty, buying_shops, buying_shops / members AS reach
    FROM bought JOIN (SELECT latent_cluster, count(*) AS members FROM latest GROUP BY ALL) USING (latent_cluster)
    QUALIFY product_rank <= 20"""

SEGMENT_PRODUCT_GAPS = f"""{_RUN_CTES}
    SELECT shop_id, latent_cluster, product_rank, product_id, reach
    FROM latest JOIN ({SEGMENT_TOP_PRODUCTS}) USING (latent_cluster)
    ANTI JOIN shop_sales USING (shop_id, product_id)"""

SEGMENT_MIGRATION = f"""{_RUN_CTES}
    SELECT run_date, previous_run_date, cluster_type,
        {_cluster_label_sql("from_cluster", "ABSENT")} AS from_label, {_cluster_label_sql("to_cluster", "ABSENT")} AS to_label, count(*) AS shops,
        count(*) / sum(count(*)) OVER (PARTITION BY run_date, cluster_type, from_cluster) AS share_of_from
    FROM moves GROUP BY run_date, previous_run_date, cluster_type, from_cluster, to_cluster"""

SEGMENT_STABILITY = f"""{_RUN_CTES},
    partners AS (
        SELECT run_date, cluster_type, (from_cluster = -1) <> (to_cluster = -1) AS flipped,
            count(*) OVER (PARTITION BY run_date, cluster_type, from_cluster) - 1 AS earlier,
            count(*) OVER (PARTITION BY run_date, cluster_type, to_cluster) - 1 AS later,
            count(*) OVER (PARTITION BY run_date, cluster_type, from_cluster, to_cluster) - 1 AS lasting
        FROM moves WHERE from_cluster IS NOT NULL AND to_cluster IS NOT NULL),
    scores AS (
        SELECT run_date, cluster_type, count(*) AS shops, avg(flipped::INTEGER) AS noise_flip_share,
            avg(earlier) * avg(later) / (count(*) - 1) AS chance,
            CASE WHEN shops < 2 THEN NULL WHEN bool_and(lasting = earlier AND lasting = later) THEN 1
                ELSE (avg(lasting) - chance) / ((avg(earlier) + avg(later)) / 2 - chance) END AS adjusted_rand
        FROM partners GROUP BY run_date, cluster_type)
    SELECT run_date, previous_run_date, cluster_type, coalesce(shops, 0) AS common_shops,
        adjusted_rand, noise_flip_share
    FROM (SELECT DISTINCT run_date, previous_run_date, cluster_type FROM moves)
    LEFT JOIN scores USING (run_date, cluster_type)"""

CLUSTER_PREDECESSORS = f"""{_RUN_CTES},
    shared AS (SELECT * EXCLUDE (shop_id), count(*) AS shops FROM moves WHERE from_cluster >= 0 GROUP BY ALL)
    SELECT later.run_date, later.cluster_type, later.cluster, later.cluster_size, from_cluster AS previous_cluster,
        coalesce(shops, 0) AS shared_shops,
        coalesce(shops / (later.cluster_size + earlier.cluster_size - shops), 0) AS jaccard
    FROM sizes AS later
    LEFT JOIN shared
        ON shared.run_date = later.run_date AND shared.cluster_type = later.cluster_type AND to_cluster = later.cluster
    LEFT JOIN sizes AS earlier
        ON earlier.run_date = previous_run_date AND earlier.cluster_type = later.cluster_type
        AND earlier.cluster = from_cluster
    WHERE later.cluster >= 0 AND later.run_date > (SELECT min(run_date) FROM runs)
    QUALIFY row_number() OVER (
        PARTITION BY later.run_date, later.cluster_type, later.cluster ORDER BY jaccard DESC, from_cluster) = 1"""

MEMBERSHIP_SPELLS = f"""{_RUN_CTES},
    islands AS (
        SELECT *,
            run_no - row_number() OVER (PARTITION BY shop_id, model_version, latent_cluster ORDER BY run_no) AS island
        FROM runs JOIN calendar USING (run_date)),
    spells AS (
        SELECT shop_id, model_version, latent_cluster, island, min(run_date) AS valid_from, max(run_no) AS run_no,
            count(*) AS length
        FROM islands GROUP BY ALL)
    SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY valid_from))::INTEGER AS spell_no,
        model_version, latent_cluster, valid_from, next_run_date AS valid_to, length AS runs
    FROM spells JOIN calendar USING (run_no)"""
