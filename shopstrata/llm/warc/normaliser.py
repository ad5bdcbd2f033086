"""Making archives seekable.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. Normalising
decompresses it once and rewrites it with one gzip member per record, plus a sidecar index of member offsets.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopstrata.llm.warc.records import CorruptArchiveError, WarcRecord, read_records
from shopstrata.llm.warc.storage import make_folder, new_file, open_file
from shopstrata.operators.ordering import with_position
from shopstrata.runtime import written

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, url string"

_GZIP_MAGIC = b"\x1f\x8b"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Return the ``path`` of each archive in a folder."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into the folder, and report ``source, path, records, damage`` for each.

    Each archive is streamed by one task, one record at a time. Records are copied byte for byte from single-member
    gzip, multi-member gzip or uncompressed input. A sidecar ``<name>.idx`` holds one JSON line of ``INDEX_SCHEMA`` per
    record. Output names are derived from the source paths, so task retries are idempotent.

    For a corrupt archive, the records before the corruption are kept and the error is reported in ``damage``. Null and
    duplicate paths are skipped.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, folder, compression_level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    make_folder(folder)
    numbered = with_position(
        archives.select("path").dropna().distinct(), ["path"], "number"
    )
    partitioned = numbered.repartitionById(
        max(numbered.count(), 1), col("number").cast("int")
    )
    return written(
        partitioned.mapInArrow(
            normalise_partition,
            "source string, path string, records bigint, damage string",
        )
    )


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    """Rewrite one archive and return its report. The index is committed last, so it never appears without its data."""
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    file_name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{file_name}",
        "records": 0,
        "damage": None,
    }
    offset = 0
    with new_file(report["path"] + INDEX_SUFFIX) as index, new_file(
        report["path"]
    ) as archive:
        try:
            for record in _read_archive_records(source):
                length = archive.write(
                    gzip.compress(bytes(record), compression_level, mtime=0)
                )
                index.write(_format_index_line(file_name, offset, length, record))
                offset += length
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _read_archive_records(path: str) -> Iterator[WarcRecord]:
    with open_file(path) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        yield from read_records(
            gzip.GzipFile(fileobj=file, mode="rb")
            if is_compressed
            else io.BufferedReader(file)
        )


def _format_index_line(
    file_name: str, offset: int, length: int, record: WarcRecord
) -> bytes:
    entry = {
        "file": file_name,
        "offset": offset,
        "length": length,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"
