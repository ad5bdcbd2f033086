"""DuckDB SQL equivalents of the queries in ``embeddings``.

Each layer is a table of ``shop_id, unit, value``. Floating-point sums use a fixed order so that shops with
identical features get identical results.
"""

from shopstrata.queries.features_sql import pivot_features_sql, scaled_values_sql
from shopstrata.schema import FEATURES

_HAS_VALID_FEATURES = " AND ".join(f"isfinite({name})" for name in FEATURES)


def _unit_weight_sql(tensor: str) -> str:
    return f"(SELECT weights FROM stored_network WHERE tensor = '{tensor}')[unit]"


def _map_layer_sql(layer_sql: str, value_expr: str) -> str:
    return f"SELECT shop_id, unit, {value_expr} AS value FROM ({layer_sql})"


def _batch_norm(layer_sql: str, prefix: str) -> str:
    mean, var, gamma, beta = (
        _unit_weight_sql(f"{prefix}_{param}")
        for param in ("mean", "var", "gamma", "beta")
    )
    return _map_layer_sql(
        layer_sql, f"(value - {mean}) / sqrt({var} + 0.001) * {gamma} + {beta}"
    )


def _dense_layer_sql(layer_sql: str, weight_tensor: str) -> str:
    return f"""
        SELECT shop_id, place % outputs + 1 AS unit, sum(value * weight ORDER BY place) AS value
        FROM ({layer_sql}) AS layer
        JOIN (
            SELECT dims[2] AS outputs, unnest(range(len(weights))) AS place, unnest(weights) AS weight
            FROM stored_network WHERE tensor = '{weight_tensor}') ON layer.unit = place // outputs + 1
        GROUP BY 1, 2"""


def _inputs_sql(table: str) -> str:
    return f"SELECT shop_id, feature_no AS unit, value FROM ({scaled_values_sql(f'(FROM {table} WHERE {_HAS_VALID_FEATURES})')})"


def _embeddings_sql(table: str) -> str:
    hidden_sql = _map_layer_sql(
        _dense_layer_sql(_batch_norm(_inputs_sql(table), "bn1"), "w1"),
        "greatest(value, 0)",
    )
    units_sql = f"""
        SELECT shop_id, list(value ORDER BY unit) AS units, unnest(list(unit)) AS unit
        FROM ({_dense_layer_sql(_batch_norm(hidden_sql, "bn2"), "w2")}) GROUP BY shop_id"""
    layer_norm_expr = (
        "(units[unit] - list_avg(units)) / sqrt(list_var_pop(units) + 0.001)"
    )
    return _map_layer_sql(
        units_sql,
        f"{layer_norm_expr} * {_unit_weight_sql('ln_gamma')} + {_unit_weight_sql('ln_beta')}",
    )


def _outputs_sql(table: str) -> str:
    hidden_sql = _map_layer_sql(
        _dense_layer_sql(_embeddings_sql(table), "w3"),
        f"greatest(value + {_unit_weight_sql('b3')}, 0)",
    )
    reconstructed_sql = _map_layer_sql(
        _dense_layer_sql(hidden_sql, "w4"), f"value + {_unit_weight_sql('b4')}"
    )
    return f"SELECT shop_id, unit, feature, value FROM ({reconstructed_sql}) JOIN stored_scaler ON unit = feature_no"


def _errors_sql(table: str) -> str:
    return f"""
        SELECT shop_id, unit, feature, restored.value - given.value AS gap
        FROM ({_outputs_sql(table)}) AS restored JOIN ({_inputs_sql(table)}) AS given USING (shop_id, unit)"""


def _distances(left_sql: str, right_sql: str) -> str:
    return f"""
        SELECT shop_id, sqrt(sum((a.value - b.value) ** 2)) AS exact, if(exact < 1e-9, 0, exact) AS distance
        FROM ({left_sql}) AS a JOIN ({right_sql}) AS b USING (shop_id, unit) GROUP BY shop_id"""


VALIDATION_SPLIT = f"""
    SELECT shop_id, row_number() OVER (ORDER BY shop_id) AS shop_position,
        row_number() OVER (ORDER BY shop_id) > 65 * count(*) OVER () // 100 AS is_validation
    FROM shop_features WHERE {_HAS_VALID_FEATURES}"""

SHOP_EMBEDDINGS = f"""
    SELECT shop_id, {", ".join(f"max(value) FILTER (unit = {unit}) AS z{unit}" for unit in range(1, 6))}
    FROM ({_embeddings_sql("shop_features")}) GROUP BY shop_id"""

RECONSTRUCTED_FEATURES = pivot_features_sql(_outputs_sql("scoring_features"))

RECONSTRUCTION_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, coalesce(errors.feature, 'all') AS feature, count(DISTINCT shop_id) AS shops,
        avg(gap * gap) AS mse, avg(abs(gap)) AS mae
    FROM ({_errors_sql(source)}) AS errors GROUP BY ROLLUP (errors.feature) HAVING shops > 0"""
    for source in ("shop_features", "scoring_features")
)

WORST_RECONSTRUCTED_SHOPS = f"""
    SELECT shop_id, (row_number() OVER (ORDER BY mse DESC, shop_id))::INTEGER AS error_rank, * EXCLUDE (shop_id)
    FROM (
        SELECT shop_id, avg(gap * gap ORDER BY unit) AS mse,
            first(feature ORDER BY abs(gap) DESC, unit) AS worst_feature,
            first(gap ORDER BY abs(gap) DESC, unit) AS worst_error
        FROM ({_errors_sql("scoring_features")}) GROUP BY shop_id)
    QUALIFY error_rank <= 100"""

EMBEDDING_DRIFT = f"""
    SELECT shop_id, scaled.distance AS feature_distance, latent.distance AS latent_distance
    FROM ({_distances(_inputs_sql("shop_features"), _inputs_sql("scoring_features"))}) AS scaled
    JOIN ({_distances(_embeddings_sql("shop_features"), _embeddings_sql("scoring_features"))}) AS latent USING (shop_id)"""
