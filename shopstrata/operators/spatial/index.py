"""Spatial index that deduplicates shop vectors into distinct points and partitions them into blocks."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sort_array,
)
from pyspark.sql.types import IntegralType

from shopstrata.functions.arrays import to_ragged, pack_ragged
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.operators.ordering import with_position
from shopstrata.operators.spatial.blocks import (
    DEFAULT_LIMITS,
    BlockedPoints,
    Budget,
    Grid,
)
from shopstrata.runtime import checkpoint_with_metrics, materialize_with_metrics
from shopstrata.schema import SHOP_ID, id_type_of, require_columns


def checkpoint_packed_vectors(
    df: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int, int]:
    """Pack the ``vector`` array as binary and checkpoint. Return the DataFrame, row count and vector length.

    Raises ``ValueError`` unless all vectors are finite and have the same length, matching ``dimensions`` if given.
    """

    @arrow_udf("binary")
    def pack_finite_vectors(vectors: pa.Array) -> pa.Array:
        values, lengths = to_ragged(vectors)
        row_idx = np.arange(len(lengths)).repeat(lengths)
        is_finite = (
            np.bincount(row_idx[~np.isfinite(values)], minlength=len(lengths)) == 0
        )
        # Adding 0 normalizes -0 to 0, so equal vectors have identical bytes.
        return pack_ragged(values[is_finite[row_idx]] + 0.0, lengths * is_finite)

    length_sql = "octet_length(vector) div 8"
    packed_df, metrics = checkpoint_with_metrics(
        df.withColumn(
            "vector", pack_finite_vectors(col("vector").cast("array<double>"))
        ),
        count="count(*)",
        broken=f"count_if({length_sql} = 0)",
        shortest=f"min({length_sql})",
        longest=f"max({length_sql})",
    )
    if metrics["broken"]:
        raise ValueError(
            f"{metrics['broken']} vectors are missing or hold something other than finite numbers"
        )
    lengths = {metrics["shortest"], metrics["longest"], dimensions} - {None}
    if len(lengths) > 1:
        raise ValueError(
            f"vectors must be equally long, but the lengths include {sorted(lengths)}"
        )
    return packed_df, metrics["count"], max(lengths, default=1)


def _has_numeric_ids(shops: DataFrame) -> bool:
    return isinstance(shops.schema[SHOP_ID].dataType, IntegralType)


def _deduplicate_points(
    shops: DataFrame, shop_count: int, max_keys: int, budget: Budget
) -> DataFrame:
    """Return each distinct ``vector`` with its ``shops`` count and its ``max_keys`` smallest ``keys``.

    If a single point could exceed the per-task limit, shops are pre-aggregated with a salt. The number of salts is
    chosen so that both aggregation stages collect lists of similar length.
    """

    def take_smallest_keys(keys: Column) -> Column:
        return F.slice(sort_array(keys), 1, max_keys).alias("keys")

    agg_exprs = (count("*").alias("shops"), take_smallest_keys(collect_list("key")))
    if shop_count <= budget.task_probes:
        return shops.groupBy("vector").agg(*agg_exprs)
    salt = pmod(F.hash("key"), lit(math.isqrt(shop_count // max_keys) + 1))
    partial_df = shops.groupBy("vector", salt).agg(*agg_exprs)
    return partial_df.groupBy("vector").agg(
        F.sum("shops").alias("shops"), take_smallest_keys(flatten(collect_list("keys")))
    )


@dataclass(frozen=True)
class ShopIndex:
    """Spatial index that stores shops with identical vectors as one point, so any number of duplicates costs one row.

    ``shops`` has ``shop_id``, the packed ``vector`` and an integer ``key`` that sorts like the id. A point's id is its
    smallest key. It stores only its first ``kept_keys`` keys, as later ones cannot rank among that many neighbours.
    """

    shops: DataFrame
    points: BlockedPoints
    shop_count: int
    point_count: int
    crowded_points: int
    kept_keys: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_keys: int, budget: Budget = DEFAULT_LIMITS
    ) -> Self:
        """Build an index from ``shop_id, vector``. Ids must be unique and may be numbers or strings."""
        require_columns(vectors.columns, [SHOP_ID, "vector"], "the vector table")
        keyed_df = vectors.select(SHOP_ID, "vector")
        if _has_numeric_ids(vectors):
            keyed_df = keyed_df.withColumn("key", col(SHOP_ID).cast("bigint"))
        else:
            keyed_df = with_position(keyed_df, [SHOP_ID], "key")
        shops, shop_count, dimensions = checkpoint_packed_vectors(keyed_df)
        grid = Grid.fit(shops, shop_count, dimensions, budget)
        distinct_df = _deduplicate_points(
            shops, shop_count, max_keys, budget
        ).withColumn("point", col("keys")[0])
        points, metrics = materialize_with_metrics(
            distinct_df.withColumn("block", grid.block_of("vector", "point")),
            points="count(*)",
            crowded=f"count_if(shops > {max_keys})",
        )
        blocked_points = BlockedPoints(grid, points, budget).outlined()
        return cls(
            shops,
            blocked_points,
            shop_count,
            metrics["points"],
            metrics["crowded"],
            max_keys,
        )

    def per_shop(self, points: DataFrame, *columns: str, numbers: int = 0) -> DataFrame:
        """Expand points to one row per shop, with the shop's ``key`` and the point's ``columns``.

        Points with a truncated key list need a join, which reads ``points`` a second time.
        ``numbers`` is an upper bound on the element count of the array columns.
        """
        exploded_df = points.filter(col("shops") <= self.kept_keys).select(
            explode("keys").alias("key"), *columns
        )
        if not self.crowded_points:
            return exploded_df
        truncated_df = points.filter(col("shops") > self.kept_keys).select(
            "vector", *columns
        )
        size_bytes = estimate_table_bytes(
            self.crowded_points, self.points.grid.dimensions + len(columns) + numbers
        )
        return exploded_df.unionByName(
            lookup_join(self.shops, truncated_df, ["vector"], size=size_bytes).select(
                "key", *columns
            )
        )

    def with_ids(
        self, df: DataFrame, key_col: str = "key", id_col: str = SHOP_ID
    ) -> DataFrame:
        """Replace ``key_col`` with an ``id_col`` column holding the corresponding shop ids."""
        if _has_numeric_ids(self.shops):
            return df.withColumn(
                key_col, col(key_col).cast(id_type_of(self.shops))
            ).withColumnRenamed(key_col, id_col)
        id_lookup = self.shops.select(
            col("key").alias(key_col), col(SHOP_ID).alias("_id")
        )
        columns = (
            col("_id").alias(id_col) if column == key_col else column
            for column in df.columns
        )
        return lookup_join(df, id_lookup, [key_col]).select(*columns)
