import gzip
import io
import json
import zlib
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pytest

from shopstrata.llm.warc.normaliser import list_archives, normalise_archives
from shopstrata.llm.warc.reader import (
    summarise_page_payloads,
    read_index,
    read_indexed_records,
)
from shopstrata.llm.warc.records import (
    CorruptArchiveError,
    read_records,
    serialise_record,
)
from shopstrata.llm.warc.writer import PageArchiver
from shopstrata.runtime import create_small_dataframe
from tests.llm.corpora import row_multiset, make_prose, with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# Synthetic pages: a heavily duplicated payload, payloads on both sides of the deduplication size threshold,
# and text that mimics WARC headers.
ROWS = [
    *(
        (page_id, f"http://example.org/{page_id}", make_prose(0, 400))
        for page_id in range(100, 160)
    ),
    *(
        (page_id, f"http://example.org/{page_id}", make_prose(page_id, 3000))
        for page_id in range(200, 260)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: revisit", "é" * 500),
    (4, "http://example.org/é", "é" * 500),
    (4, "http://example.org/é", "é" * 500),
    (None, "http://example.org/nameless", "é" * 500),
    (5, "http://example.org/short", "x" * 999),
    (6, "http://example.org/short", "x" * 999),
    (
        -7,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (8, "http://example.org/long", make_prose(8, 600_000)),
]
RECORDS = [
    serialise_record({"WARC-Type": "resource"}, make_prose(seed, 500).encode())
    for seed in range(40)
]


def round_trip(spark, rows, directory):
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA).coalesce(2)
    )
    streams = PageArchiver(file_bytes=300_000).write(pages, f"{directory}/streams")
    report = normalise_archives(streams, f"{directory}/seekable").collect()
    return report, summarise_page_payloads(
        read_indexed_records(
            read_index(spark, f"{directory}/seekable"), f"{directory}/seekable"
        )
    )


def members(data: bytes) -> list[bytes]:
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def test_pages_round_trip_with_one_indexed_gzip_member_per_record(spark, tmp_path):
    report, pages = round_trip(spark, ROWS, tmp_path / "a folder")
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        latest_id = max(
            other_id
            for other_id, _, other_html in ROWS
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", latest_id)
            if len(payload) >= 1000 and page_id != latest_id
            else ("response", None)
        )
        expected[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    assert row_multiset(pages.drop("url")) == expected

    assert len(report) > 2 and sum(row.records for row in report) == len(ROWS)
    for row in report:
        [stream], data = (
            members(Path(row.source).read_bytes()),
            Path(row.path).read_bytes(),
        )
        index = [
            json.loads(line)
            for line in Path(f"{row.path}.idx").read_text().splitlines()
        ]
        fetched = [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert (
            fetched == members(data)
            and b"".join(fetched) == stream
            and len(fetched) == row.records
        )
        revisits = [
            record
            for record in read_records(io.BytesIO(stream))
            if record.fields["warc-type"] == "revisit"
        ]
        assert not any(record.payload for record in revisits)


def test_empty_input_returns_no_rows(spark, tmp_path):
    report, pages = round_trip(spark, [], tmp_path)
    assert report == [] and pages.collect() == []


def test_accepts_plain_and_gzip_archives_and_reports_corruption(spark, tmp_path):
    (tmp_path / "in").mkdir()
    single_member = gzip.compress(b"".join(RECORDS))
    contents = {
        "plain.warc": b"".join(RECORDS),
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "whole.warc.gz": single_member,
        # Deliberately corrupted for the test.
        "cut.warc.gz": single_member[: len(single_member) // 2],
        "junk.warc": RECORDS[0] + b"junk\r\n",
    }
    for name, data in contents.items():
        (tmp_path / "in" / name).write_bytes(data)
    for _ in range(2):
        report = normalise_archives(
            list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
        ).collect()
    status_by_file = {
        Path(row.source).name: (row.records, row.damage is not None) for row in report
    }
    n_recovered, is_corrupt = status_by_file.pop("cut.warc.gz")
    assert (
        0 < n_recovered < 40
        and is_corrupt
        and status_by_file.pop("junk.warc") == (1, True)
    )
    assert list(status_by_file.values()) == [(40, False)] * 3
    first_records = read_indexed_records(
        read_index(spark, str(tmp_path / "out")).filter("offset = 0"),
        str(tmp_path / "out"),
    )
    assert [bytes(row.payload) for row in first_records.collect()] == [
        make_prose(0, 500).encode()
    ] * 5


def test_parses_folded_headers_and_requires_content_length():
    [record] = read_records(
        io.BytesIO(
            b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-LENGTH:2\r\n\r\nab\r\n\r\n"
        )
    )
    assert (record.fields["note"], record.payload) == ("one two", b"ab")
    with pytest.raises(CorruptArchiveError, match="no length"):
        list(read_records(io.BytesIO(b"WARC/1.0\r\nNote: one\r\n\r\n")))
