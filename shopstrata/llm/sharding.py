"""Uniform random shuffle of an arbitrarily large table into shards with balanced row counts.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second pass applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniform permutation (Rao, 1961; Sandelius, 1962), which is
then split into shards.

An initial statistics pass stores 16 bytes per row to compute bucket sizes and offsets, so the input is read twice.
Additional reads are only needed for heavily duplicated rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from shopstrata.llm.columns import pack_columns, row_hash
from shopstrata.llm.draws import SkewedDraws
from shopstrata.runtime import collect_bounded, write_with_metrics
from shopstrata.schema import extend_schema, quoted

MAX_BUCKETS = 1 << 24

_FIELD_BYTES = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class ShardShuffle:
    """A shuffle into shards that is deterministic for the same rows and settings.

    ``bucket_bytes`` is the approximate amount of data each task holds in memory.
    """

    shards: int
    seed: int = 42
    bucket_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.shards < 1 or self.bucket_bytes < 1:
            raise ValueError("shards and bucket_bytes must be positive")

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one.

        Every row gets its own slot, including duplicates and rows with nulls. Existing ``shard`` and ``slot`` columns
        are replaced. Empty input gives empty output. The input must be identical on every read: the job fails if a
        bucket's row count differs from its precomputed count.
        """
        columns = df.drop("shard", "slot").columns
        lengths = (
            coalesce(octet_length(col(quoted(name)).cast("string")), lit(0))
            for name in columns
        )
        row_bytes = sum(length.cast("long") + _FIELD_BYTES for length in lengths).alias(
            "size"
        )
        shuffle_key = row_hash(columns, self.seed).alias("draw")
        row_stats, metrics = write_with_metrics(
            df.select(shuffle_key, row_bytes), total="coalesce(sum(size), 0)"
        )
        num_buckets = max(self.shards, math.ceil(metrics["total"] / self.bucket_bytes))
        hot_keys = SkewedDraws.among(row_stats)
        bucket = pmod("draw", lit(num_buckets)).cast("int")
        bucketed = hot_keys.told_apart(
            df.select(pack_columns(columns), shuffle_key)
        ).withColumn("bucket", bucket)
        bucket_offsets = _compute_bucket_offsets(
            bucketed if hot_keys.size else row_stats.withColumn("bucket", bucket),
            num_buckets,
        )
        shard_offsets = np.arange(self.shards) * bucket_offsets[-1] // self.shards
        seed = self.seed

        def shuffle_bucket(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket_id = key[0].as_py()
            rows = pa.concat_batches(list(batches))
            if len(rows) != bucket_offsets[bucket_id + 1] - bucket_offsets[bucket_id]:
                raise ValueError(
                    "the rows changed after they were counted; store them before shuffling"
                )
            return _shuffle_bucket(
                rows,
                np.random.default_rng([seed, bucket_id]),
                bucket_offsets[bucket_id],
                shard_offsets,
            )

        schema = extend_schema([bucketed.schema["row"]], "shard int, slot bigint")
        by_bucket = bucketed.repartitionById(num_buckets, "bucket").groupBy("bucket")
        return by_bucket.applyInArrow(shuffle_bucket, schema).select(
            "row.*", "shard", "slot"
        )

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write Parquet in slot order under ``<path>/shard=<n>`` and return the table. ``path`` must not exist."""
        sharded = self.assign(df)
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
        return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _compute_bucket_offsets(bucketed: DataFrame, num_buckets: int) -> np.ndarray:
    """Return each bucket's starting row offset, followed by the total row count."""
    bucket_counts = collect_bounded(
        bucketed.groupBy("bucket").count(), MAX_BUCKETS, "buckets; raise bucket_bytes"
    )
    counts = np.zeros(num_buckets + 1, np.int64)
    counts[bucket_counts["bucket"].to_numpy() + 1] = bucket_counts["count"].to_numpy()
    return counts.cumsum()


def _shuffle_bucket(
    bucket: pa.RecordBatch,
    rng: np.random.Generator,
    bucket_offset: int,
    shard_offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Shuffle a bucket and assign shards and slots. Sort by ``draw`` first, since arrival order varies between runs."""
    order = pc.sort_indices(bucket["draw"]).to_numpy().copy()
    _fisher_yates(order, rng)
    for start in range(0, len(order), _ROWS_PER_BATCH):
        indices = order[start : start + _ROWS_PER_BATCH]
        position = bucket_offset + start + np.arange(len(indices))
        shard = (np.searchsorted(shard_offsets, position, "right") - 1).astype(np.int32)
        slot = position - shard_offsets[shard]
        yield pa.record_batch(
            {"row": bucket["row"].take(indices), "shard": shard, "slot": slot}
        )


def _fisher_yates(items: np.ndarray, rng: np.random.Generator) -> None:
    """Shuffle in place by swapping each item with a uniformly chosen item at or after its index."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
