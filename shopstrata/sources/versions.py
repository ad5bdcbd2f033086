"""Versioned writes that replace the data under a path without deleting any files.

Each write goes to a new directory (``v000001``, ``v000002``, ...) and is committed by creating a marker file in it.
Partial writes are never visible, and in-progress writes do not affect readers.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shopstrata.sources import files

COMPLETION_MARKER = "_COMPLETE"

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_NON_VERSION_GLOB = "{[^v_.]*,v,v[^0-9]*}"


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version's directory. Raise if the path holds unversioned data, which a version would shadow."""
    conflicting_path = (
        path
        if files.is_file(spark, path)
        else files.find_any_match(spark, f"{path}/{_NON_VERSION_GLOB}")
    )
    if conflicting_path:
        raise FileExistsError(
            f"cannot write to {path}: {conflicting_path} is not an earlier version"
        )
    latest_version = next(
        files.iter_glob_descending(spark, f"{path}/{_VERSION_GLOB}"), "0"
    )
    return f"{path}/v{int(latest_version[-_VERSION_DIGITS:]) + 1:0{_VERSION_DIGITS}d}"


def mark_complete(spark: SparkSession, directory: str) -> None:
    files.create_marker(spark, f"{directory}/{COMPLETION_MARKER}")


def iter_completed_versions(
    spark: SparkSession, path: str, *subdir_globs: str
) -> Iterator[str]:
    """Iterate over committed version directories, or committed subdirectories matching the globs, newest first."""
    markers = files.iter_glob_descending(
        spark, "/".join([path, _VERSION_GLOB, *subdir_globs, COMPLETION_MARKER])
    )
    return (marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's path, or ``path`` if there is none (e.g. an externally written table)."""
    return next(iter_completed_versions(spark, path), path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version if the block exits without an error."""
    version_dir = next_version_path(spark, path)
    yield version_dir
    mark_complete(spark, version_dir)
