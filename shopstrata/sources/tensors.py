"""Read and write model parameters as a Parquet table with one row per named tensor."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.arrays import to_numpy_array, ragged_column
from shopstrata.runtime import collect_bounded
from shopstrata.schema import Schema
from shopstrata.sources.tables import read_parquet, write_parquet

Tensors = dict[str, np.ndarray]

TENSORS_SCHEMA: Schema = {
    "tensor": "string",
    "dims": "array<int>",
    "weights": "array<double>",
}
MAX_TENSORS = 64


def tensors_to_df(spark: SparkSession, tensors: Tensors) -> DataFrame:
    arrays = [np.asarray(array, dtype=np.float64) for array in tensors.values()]
    table = pa.table(
        {
            "tensor": list(tensors),
            "dims": pa.array([array.shape for array in arrays], pa.list_(pa.int32())),
            "weights": ragged_column(
                np.concatenate(arrays, axis=None),
                np.array([array.size for array in arrays]),
            ),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def write_tensors(spark: SparkSession, tensors: Tensors, path: str) -> None:
    write_parquet(tensors_to_df(spark, tensors), path)


def read_tensors(spark: SparkSession, path: str) -> Tensors:
    table = collect_bounded(
        read_parquet(spark, path, TENSORS_SCHEMA), MAX_TENSORS, f"tensors in {path}"
    )
    return {
        name.as_py(): to_numpy_array(weights.values).reshape(dims.as_py())
        for name, dims, weights in zip(*table.columns, strict=True)
    }
