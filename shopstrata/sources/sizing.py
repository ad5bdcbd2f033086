"""Shuffle partition sizing for large file-backed tables.

Adaptive query execution sizes partitions by compressed bytes. Sales data compresses so well that such a partition
can expand to a gigabyte when sorted or grouped, so these shuffles are sized from their input files instead.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shopstrata.sources import files

# Target input size per task: a little over one million sales rows.
TASK_BYTES = 4 << 20
SMALL_BYTES = 16 << 20

_MAX_SAMPLED_FILES = 64


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate a partition count of one per ``TASK_BYTES`` of input, or return ``None`` if Spark's default suffices.

    File sizes are sampled when there are many files. The estimate affects only parallelism, never results.
    """
    spark = rows.sparkSession
    paths = sorted(rows.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    total_bytes = (
        sum(files.size(spark, unquote(path)) for path in sampled_paths)
        * len(paths)
        / max(len(sampled_paths), 1)
    )
    return (
        max(math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism)
        if total_bytes > SMALL_BYTES
        else None
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the input file size."""
    num_partitions = estimate_num_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )
