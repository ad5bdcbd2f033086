"""Utilities to list files, move files and create markers on any Hadoop file system configured for Spark."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def iter_glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over paths matching a glob pattern in descending name order, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def find_any_match(spark: SparkSession, pattern: str) -> str | None:
    """Return one path matching a glob pattern, or ``None`` if nothing matches."""
    return next(iter_glob_descending(spark, pattern), None)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of all paths matching a glob pattern."""
    return sorted(iter_glob_descending(spark, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under a path to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def move_into(spark: SparkSession, pattern: str, folder: str) -> None:
    """Move files matching a glob pattern into ``folder``, raising instead of overwriting an existing file."""
    fs, target_dir = _resolve_path(spark, folder)
    for path in glob_paths(spark, pattern):
        fs.mkdirs(target_dir)
        destination = _resolve_path(spark, f"{folder}/{path.rsplit('/', 1)[1]}")[1]
        if fs.exists(destination) or not fs.rename(
            _resolve_path(spark, path)[1], destination
        ):
            raise OSError(f"cannot move {path} into {folder}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. The file is empty, so it cannot be partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()
