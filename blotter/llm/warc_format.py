"""Serialize and parse WARC 1.1 (ISO 28500) records in byte streams, gzipped per file or per record."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Exceptions that decompressing or parsing a corrupt archive can raise.
CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_BLANK_LINES = (b"\r\n", b"\n")
_RECORD_TERMINATOR = b"\r\n\r\n"

Headers = dict[str, str]


def create_gzip_compressor(level: int):
    """Create a compressor that outputs a single gzip member."""
    return zlib.compressobj(level, zlib.DEFLATED, _GZIP_WINDOW)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers whose value is None. Headers must not contain line breaks."""
    fields = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            VERSION,
            f"{fields}\r\nContent-Length: {len(block)}".encode(),
            _RECORD_TERMINATOR,
            block,
            _RECORD_TERMINATOR,
        ]
    )


def html_response_head(content_length: int) -> bytes:
    """Return the HTTP status line and headers for an HTML response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % content_length
        + _RECORD_TERMINATOR
    )


def parse_member(member: bytes) -> tuple[Headers, bytes]:
    """Parse a single-record gzip member into its headers (with lowercase names) and payload."""
    record = io.BytesIO(zlib.decompress(member, _GZIP_WINDOW))
    headers = _parse_head(_read_head(record))
    block = record.read(int(headers["content-length"]))
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_RECORD_TERMINATOR)[2] if is_http else block


def split_into_members(
    archive: BinaryIO, level: int
) -> Iterator[tuple[Headers, bytes]]:
    """Decompress a gzipped archive in one pass, yielding each record's headers and the record as its own gzip member.

    Records are framed by their declared length, never by their content, and are copied in chunks, so only one
    compressed record is in memory at a time. Raises one of `CORRUPTION_ERRORS` at the first truncated or
    malformed record.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=archive, mode="rb"))
    while raw_headers := _read_head(stream):
        headers = _parse_head(raw_headers)
        compressor = create_gzip_compressor(level)
        parts = [compressor.compress(raw_headers)]
        remaining = int(headers["content-length"])
        while remaining and (chunk := stream.read(min(remaining, _COPY_BYTES))):
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError("a record does not end where its Content-Length says")
        yield headers, b"".join(
            [*parts, compressor.compress(_RECORD_TERMINATOR), compressor.flush()]
        )


def _read_head(stream: BinaryIO) -> bytes:
    """Read a record's header section, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    raw_headers = bytearray(line)
    while raw_headers and line not in _BLANK_LINES:
        line = stream.readline(_MAX_HEADER_BYTES - len(raw_headers))
        if not line:
            raise ValueError("a record's headers do not end")
        raw_headers += line
    return bytes(raw_headers)


def _parse_head(raw_headers: bytes) -> Headers:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\n")[1:-2]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return headers
