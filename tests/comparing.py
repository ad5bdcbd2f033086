"""Helpers for comparing tables regardless of row order, and for converting small tables to and from Spark."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from shopstrata.sources import versions


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match. Floats may differ by ``tolerance``; null is distinct from NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result, run_sql(sql, data_dir))


@contextmanager
def computed_ahead(
    compute: Callable, cases: Iterable
) -> Iterator[dict[object, Future]]:
    """Run the cases concurrently and yield their futures. Sequential queries on small tables leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(compute, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. Use only for options that the test session leaves at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def as_arrays(vectors: DataFrame) -> tuple[list, np.ndarray]:
    """Collect ``shop_id, vector`` rows into an ascending list of ids and the corresponding matrix of vectors."""
    rows = sorted(vectors.collect())
    return [row.shop_id for row in rows], np.array([row.vector for row in rows])


def make_vectors_df(spark: SparkSession, ids: list, points: np.ndarray) -> DataFrame:
    """Create a ``shop_id, vector`` DataFrame with the rows in a seeded random order."""
    order = np.random.default_rng(0).permutation(len(ids))
    table = pa.table(
        {
            "shop_id": ids or pa.array([], pa.int64()),
            "vector": pa.array(points.tolist(), pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table.take(order))


def read_current_version(spark: SparkSession, path: Path | str) -> DataFrame:
    """Read the current version of a table directly with Spark's Parquet reader."""
    return spark.read.parquet(versions.current_version_path(spark, str(path)))


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that is incremented each time one of its rows is computed."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter
