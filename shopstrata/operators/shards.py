"""Cached vector shards for iterative model fitting, where each pass reduces to one fixed-size sum."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shopstrata.functions.arrays import to_matrix, matrix_column
from shopstrata.runtime import repartition_and_group
from shopstrata.schema import SHOP_ID

SHARD_ROWS = 150_000
FAN_IN = 256


@dataclass(frozen=True)
class Shards:
    """Cached ``shard, dimensions, matrix`` rows, each holding one shard's vectors sorted by shop id."""

    table: DataFrame
    count: int

    def total(
        self, aggregate_fn: Callable[[int, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``aggregate_fn(shard, vectors)`` over all shards.

        Partial sums are tree-reduced in shard order, ``FAN_IN`` at a time, so the result is the same on any cluster.
        """

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, dimensions, matrix in zip(*batch.columns, strict=True):
                    vectors = np.frombuffer(matrix.as_buffer()).reshape(
                        -1, dimensions.as_py()
                    )
                    sums = matrix_column(aggregate_fn(shard.as_py(), vectors)[None])
                    yield pa.record_batch({"shard": [shard], "sums": sums})

        def merge_partial_sums(key: tuple, partial_sums: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": list(key),
                    "sums": matrix_column(_sum_in_shard_order(partial_sums)[None]),
                }
            )

        schema = "shard int, sums array<double>"
        sums_df = self.table.mapInArrow(compute_partial_sums, schema)
        num_rows = self.count
        while num_rows > FAN_IN:
            grouped = sums_df.withColumn(
                "group", expr(f"int(shard div {FAN_IN})")
            ).groupBy("group")
            sums_df = grouped.applyInArrow(merge_partial_sums, schema)
            num_rows = -(-num_rows // FAN_IN)
        return _sum_in_shard_order(sums_df.toArrow())


def _sum_in_shard_order(partial_sums: pa.Table) -> np.ndarray:
    return to_matrix(partial_sums.sort_by("shard")["sums"]).sum(axis=0)


def _pack_shard(rows: pa.Table) -> pa.Table:
    vectors = to_matrix(rows.sort_by(SHOP_ID)["vector"])
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimensions": [vectors.shape[1]],
            "matrix": [vectors.tobytes()],
        }
    )


@contextmanager
def sharded(vectors: DataFrame, shard: Column, count: int) -> Iterator[Shards]:
    """Cache ``shop_id, vector`` in ``count`` shards. ``shard`` must assign each at most about ``SHARD_ROWS`` rows."""
    sharded_df = vectors.select(SHOP_ID, "vector", shard.cast("int").alias("shard"))
    packed_df = (
        repartition_and_group(sharded_df, "shard", count)
        .applyInArrow(_pack_shard, "shard int, dimensions bigint, matrix binary")
        .persist()
    )
    try:
        yield Shards(packed_df, count)
    finally:
        packed_df.unpersist()
