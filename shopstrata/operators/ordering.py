"""Compute ranks and running totals over data too large for a single window partition.

Rows are range-partitioned by sort key. Each task accumulates within its partition and adds the preceding ones' total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, row_number

from shopstrata.operators.joins import SALT_BUCKETS
from shopstrata.runtime import checkpoint


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_range`` and a ``_serial`` that increments within it.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent across reads.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = partitioned.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    return checkpoint(indexed)


def with_position(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in ascending ``order_by`` order."""
    partitioned = _range_partition(df, order_by)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, total = [], 0
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [total + 1 - first_serial]
        total += row_count
    offset = expr(
        f"cast(array({', '.join(map(str, offsets))}) AS array<bigint>)[_range]"
    )
    return partitioned.select(
        *df.columns, (col("_serial") + offset).alias(output_column)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<name>_upto`` and the total ``<name>_total`` per key for each of ``sum_columns``."""
    partitioned = _range_partition(
        df, [*keys, *([order_by] if isinstance(order_by, str) else order_by)]
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *keys,
            "_range",
            *(
                (F.sum(name).over(cumulative_window) - col(name)).alias(
                    f"{name}_before"
                )
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
        )
    )
    partition_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns,
        *(
            (col(f"{name}_before") + F.sum(name).over(partition_window)).alias(
                f"{name}_upto"
            )
            for name in sum_columns
        ),
        *(f"{name}_total" for name in sum_columns),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies small limits within each input partition before the shuffle. Larger limits use explicit salting.
    """

    def rank_and_limit(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *keys, pmod(F.hash(*df.columns), lit(SALT_BUCKETS)))
    return rank_and_limit(df, *keys)
