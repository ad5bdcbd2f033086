"""Utilities for Spark session setup, materializing intermediate results and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.schema import Schema, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Late data is never dropped, so streaming state grows without bound and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sales data compresses to three bytes per row, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Clustering reuses the same few hundred generated classes for every model.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
GROUPS_PER_TASK = 4

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = Lock()


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and f"{urlsplit(configured_dir).path.strip('./')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
        return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_shuffles(rows: DataFrame) -> None:
    """Clean up the shuffle files of a DataFrame that has just been materialized or collected.

    Otherwise they remain until the driver runs garbage collection, and accumulate across the steps of a job.
    """
    rows.rdd.cleanShuffleDependencies(blocking=True)


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle files. Its inputs should be materialized tables."""
    checkpointed_df = checkpoint(rows)
    release_shuffles(rows)
    return checkpointed_df


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, metric_exprs: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
        )
    )
    return materialized_df, observation.get


def checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows and evaluate SQL aggregates over them in the same pass."""
    return _materialize_with_metrics(checkpoint, rows, metric_exprs)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    return _materialize_with_metrics(settled, rows, metric_exprs)


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count="count(*)")
    return checkpointed_df, metrics["count"]


def written(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet in the shared directory and reading it back.

    Iterative joins need this: a checkpoint inherits its plan's size estimate, which each self-join squares.
    """
    path = new_work_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Write the rows to the shared directory and evaluate SQL aggregates over them in the same pass."""
    return _materialize_with_metrics(written, rows, metric_exprs)


def repartition_by_group_id(
    rows: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Repartition by an integer column with roughly ``num_groups`` distinct values, assigning groups round-robin.

    Once all cores are in use, each task handles several groups. The partition count is then a power of two, so
    group IDs with any odd stride are still distributed evenly.
    """
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, num_groups // GROUPS_PER_TASK
    )
    return rows.repartitionById(
        min(num_groups, 1 << (num_tasks - 1).bit_length()), group_col
    )


def repartition_and_group(
    rows: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Repartition with ``repartition_by_group_id``, then group by the same integer column."""
    return repartition_by_group_id(rows, group_col, num_groups).groupBy(group_col)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising instead of truncating if it exceeds ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"more than {limit} {description}")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the plan, so reading them launches no tasks."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    return map_concurrently(spark, lambda step: step(), steps)
