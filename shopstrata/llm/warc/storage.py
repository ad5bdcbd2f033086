"""Shared file system access for executor tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (not URL-encoded, ``s3a`` scheme for S3) to a PyArrow file system and path."""
    if ":/" not in path:
        return LocalFileSystem(), posixpath.abspath(path)
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def make_folder(path: str) -> None:
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path)


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and move it to ``path`` on success. A failed task leaves at most the temp file."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
