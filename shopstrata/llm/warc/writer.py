"""Writing pages to WARC archives, deduplicating large payloads."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from gzip import GzipFile
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha1

from shopstrata.llm.warc.records import serialise_record
from shopstrata.llm.warc.storage import make_folder, new_file
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import written

PAGE_ID_FIELD = "X-Page-Id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class PageArchiver:
    """Writes WARC files of about ``file_bytes`` uncompressed, each as a single gzip stream at the fastest level."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 256 << 20

    def write(
        self, pages: DataFrame, folder: str, captured_at: datetime | None = None
    ) -> DataFrame:
        """Write a record for each row of ``page_id, url, html``, and return the ``path`` of every file.

        Use only the returned paths, as a failed task may leave orphan files. Among pages with an identical payload of
        at least ``min_revisit_bytes``, all rows with the largest id are written as responses and the rest as revisits.
        Null ids sort lowest. Null html becomes an empty payload, a null URL becomes ``about:blank``, and other columns
        are ignored.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        make_folder(folder)
        write_files = partial(_write_files, folder, date, self.file_bytes)
        return written(
            self._with_originals(pages).mapInArrow(write_files, "path string")
        )

    def _with_originals(self, pages: DataFrame) -> DataFrame:
        """Add the ``original`` page id for large duplicate payloads. Only digests are shuffled to find duplicates."""
        payloads = pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        hashed = payloads.withColumn("digest", sha1("payload"))
        large_pages = hashed.filter(length("payload") >= self.min_revisit_bytes)
        groups = large_pages.groupBy("digest").agg(
            F.max("page_id").alias("original"), count("*").alias("copies")
        )
        return lookup_join(
            hashed, groups.filter("copies > 1").drop("copies"), ["digest"], "left"
        )


def _write_files(
    folder: str, date: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (_serialise_page_record(page, date) for page in _iter_rows(batches))
    for first_record in records:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(path) as file, GzipFile("", "wb", 1, file, mtime=0) as stream:
            remaining_bytes = size - stream.write(first_record)
            while remaining_bytes > 0 and (record := next(records, None)):
                remaining_bytes -= stream.write(record)
        yield pa.record_batch({"path": [path]})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialise_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        fields,
        _HTTP_HEADER % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )
