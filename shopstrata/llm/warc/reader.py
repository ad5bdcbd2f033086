"""Reading normalised archives through their indexes."""

import gzip
import io
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopstrata.llm.warc.normaliser import INDEX_SCHEMA, INDEX_SUFFIX
from shopstrata.llm.warc.records import read_records
from shopstrata.llm.warc.storage import open_file
from shopstrata.llm.warc.writer import PAGE_ID_FIELD
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import written

TASK_BYTES = 64 << 20

_READ_RANGE_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations for a folder of normalised archives."""
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_indexed_records(index: DataFrame, folder: str) -> DataFrame:
    """Return ``file, offset, fields, payload`` for each record in ``index``. Filter the index to read a subset.

    Gzip members that start in the same 1 MiB range are fetched in one read. A file can be split across many tasks.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (file_name, _), range_entries in groupby(
            entries, itemgetter("file", "stretch")
        ):
            yield pa.RecordBatch.from_pylist(
                list(_read_gzip_members(folder, file_name, list(range_entries))),
                _RECORD_SCHEMA,
            )

    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    locations = index.selectExpr(
        "file", "offset", "length", f"offset DIV {_READ_RANGE_BYTES} AS stretch"
    )
    ordered = locations.repartition(
        num_partitions, "file", "stretch"
    ).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _read_gzip_members(
    folder: str, file_name: str, entries: list[dict]
) -> Iterator[dict]:
    range_start = entries[0]["offset"]
    with open_file(f"{folder}/{file_name}") as file:
        data = file.read_at(
            entries[-1]["offset"] + entries[-1]["length"] - range_start, range_start
        )
    for entry in entries:
        member_start = entry["offset"] - range_start
        [record] = read_records(
            io.BytesIO(
                gzip.decompress(data[member_start : member_start + entry["length"]])
            )
        )
        yield {
            "file": file_name,
            "offset": entry["offset"],
            "fields": record.fields,
            "payload": record.payload,
        }


def summarise_page_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each page record.

    Size and SHA-1 are computed from the bytes read. A revisit takes them from the response it references, with that
    page's id as ``refers_to``, or gets nulls if the response is missing from ``records``.
    """
    metadata = records.selectExpr(
        f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS holder",
        "fields['warc-target-uri'] AS url",
    )
    pages = written(metadata)
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payload_lookup = responses.selectExpr(
        "holder", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    originals = lookup_join(
        payload_lookup, revisits.select("holder").distinct(), ["holder"], "left_semi"
    ).distinct()
    resolved = responses.unionByName(
        lookup_join(revisits, originals, ["holder"], "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
