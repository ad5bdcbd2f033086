"""Parsing and serialising WARC records."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

WARC_VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated record."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record. ``head`` is the raw version line and header; ``fields`` maps lowercase field names to values."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return b"".join((self.head, self.block, BLANK_LINE))

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    header = b"\r\n".join((WARC_VERSION, *lines, b"Content-Length: %d" % len(block)))
    return b"".join((header, BLANK_LINE, block, BLANK_LINE))


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a stream. Blocks are read by Content-Length, so they may contain any bytes, even a record."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        header, fields = _read_header(line, stream)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("a record states no length")
        yield WarcRecord(header, fields, b"".join(_read_exactly(stream, int(length))))


def _read_header(first_line: bytes, stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    lines, fields, name = [first_line], {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchiveError("the stream ends inside a record's fields")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t\r\n")
    return b"".join([*lines, line]), fields


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _READ_BYTES))
        if not chunk:
            raise CorruptArchiveError("the stream ends inside a record's block")
        length -= len(chunk)
        yield chunk
