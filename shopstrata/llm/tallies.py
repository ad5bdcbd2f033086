"""Aggregate fixed-size count vectors over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``count_fn`` returns for each batch. Only the final sum is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, batches), np.zeros(size, np.int64))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "count": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "place bigint, count bigint")
    sums = partial_sums.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[sums["place"].to_numpy()] = sums["count"].to_numpy()
    return counts
