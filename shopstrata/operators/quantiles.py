"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task's memory. Here, a sketch first brackets each target
rank. Values outside the brackets are clamped to the bounds, which preserves the order statistics inside and lets
partial aggregation reduce the rest to a few counts. Only the brackets, each under 1% of a large group, are shuffled.
They are range-partitioned for sorting, so the sort also scales with the number of tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, posexplode

from shopstrata.functions.wide import (
    assemble_vector,
    finite_or_null_exprs,
    finite_sql,
    per_column,
)
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.operators.ordering import with_running_totals
from shopstrata.runtime import checkpoint_with_count, create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# The relative rank error of ``percentile_approx`` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# The rank margin around a quantile exceeds ten standard errors for a KLL sketch of this size (under 100 kB).
BRACKET_SKETCH_SIZE = 4096
BRACKET_MARGIN = 0.004

# Below this group size the margin covers too few ranks, so the whole group is sorted instead.
SMALL_GROUP_THRESHOLD = 2_500


def unpivot_features(table: DataFrame, names: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot to one row per finite value: the ``kept`` columns, ``place`` (index into ``names``) and ``value``."""
    return table.select(
        *kept, posexplode(assemble_vector(names)).alias("place", "value")
    ).filter(finite_sql("value"))


def build_feature_index(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a ``place, feature`` lookup for all ``names``, so reports also list features with no values."""
    return create_small_dataframe(
        spark, enumerate(names), {"place": "int", "feature": "string"}
    )


def interpolate_quantile(upto: str, total: str, share: float) -> Column:
    """Build an aggregate for the ``share`` quantile of ``value`` from cumulative count ``upto`` and group size ``total``."""
    position = f"({total} - 1) * {share}D"
    lower, upper = (
        f"min(value) FILTER (WHERE {upto} > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"if(max({total}) > 0, {lower} + ({upper} - {lower}) * max({position} % 1), NULL)"
    )


def _compute_brackets(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    """Compute each group's ``ends`` array: a lower and an upper bound for each quantile, flattened in column order."""
    bound_specs = [
        (share + sign * BRACKET_MARGIN, f"{sign} * double('inf')")
        for share in shares
        for sign in (-1, 1)
    ]
    ranks = ", ".join(f"{min(max(rank, 0), 1)}D" for rank, _ in bound_specs)
    sketch = f"kll_sketch_agg_double(double({{name}}), {BRACKET_SKETCH_SIZE})"
    estimates = f"if(count({{name}}) < {SMALL_GROUP_THRESHOLD}, NULL, kll_sketch_get_quantile_double({sketch}, array({ranks})))"
    bounds = ", ".join(
        (
            f"coalesce(found[{index}], {infinite_bound})"
            if 0 < rank < 1
            else infinite_bound
        )
        for index, (rank, infinite_bound) in enumerate(bound_specs)
    )
    group_estimates = (
        rows.selectExpr(*keys, *finite_or_null_exprs(names))
        .groupBy(*keys)
        .agg(per_column(estimates, names, "ends"))
    )
    return group_estimates.withColumn(
        "ends", expr(f"flatten(transform(ends, found -> array({bounds})))")
    )


def _with_brackets(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    brackets, group_count = checkpoint_with_count(
        _compute_brackets(rows, keys, names, shares)
    )
    if not keys:
        return rows.withColumn("ends", brackets.scalar())
    return lookup_join(
        rows,
        brackets,
        keys,
        size=estimate_table_bytes(
            group_count, len(keys) + 2 * len(shares) * len(names)
        ),
    )


def _clamp_to_brackets_sql(count: int) -> str:
    """Build SQL that clamps ``value`` to ``count`` ascending brackets.

    A value outside every bracket maps to the nearest bound below it, or to the first bound if there is none.
    """
    bounds = [f"ends[{2 * count} * place + {index}]" for index in range(2 * count)]
    brackets = zip(bounds[::2], bounds[1::2], strict=True)
    return f"greatest({bounds[0]}, {', '.join(f'if(value >= {low}, least(value, {high}), NULL)' for low, high in brackets)})"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    shares: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles for each group of non-null ``keys`` and ``place`` (index into ``names``).

    The result has ``value_count`` and one column per entry in ``shares``. Null and non-finite values are skipped
    independently for each input column. The input is read twice.
    """
    sorted_shares = sorted(shares.values())
    value_counts = (
        unpivot_features(
            _with_brackets(rows, keys, names, sorted_shares), names, *keys, "ends"
        )
        .selectExpr(
            *keys, "place", "value", f"{_clamp_to_brackets_sql(len(shares))} AS moved"
        )
        .groupBy(
            *keys,
            "place",
            expr("moved AS value"),
            expr("signum(value - moved) AS side"),
        )
        .count()
    )
    cumulative_counts = with_running_totals(
        value_counts, [*keys, "place"], ["value", "side"], ["count"]
    )
    covers_target_rank = " OR ".join(
        f"upto > floor((total - 1) * {share}D) AND upto - count <= ceil((total - 1) * {share}D)"
        for share in sorted_shares
    )
    return (
        cumulative_counts.withColumnsRenamed(
            {"count_upto": "upto", "count_total": "total"}
        )
        .filter(covers_target_rank)
        .withColumn(
            "value",
            expr(
                "if(side = 0, value, raise_error('a quantile lies outside its bracket'))"
            ),
        )
        .groupBy(*keys, "place")
        .agg(
            F.max("total").alias("value_count"),
            *(
                interpolate_quantile("upto", "total", share).alias(name)
                for name, share in shares.items()
            ),
        )
    )


def approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    shares: Mapping[str, float],
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, with a rank error of at most ``1 / SKETCH_ACCURACY``."""
    estimates = percentile_approx("value", list(shares.values()), SKETCH_ACCURACY)
    quantile_exprs = (estimates[index].alias(name) for index, name in enumerate(shares))
    return (
        unpivot_features(rows, names, *keys)
        .groupBy(*keys, "place")
        .agg(F.count("*").alias("value_count"), *quantile_exprs)
    )
