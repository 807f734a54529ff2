"""Encoding and parsing of individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

Headers = dict[str, str]

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 2**26
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")
_STATUS_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_gzip_record(headers: Headers, block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so that readers can start at any record."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        _CRLF.join([*map(str.encode, lines), b"", block, b"", b""]),
        compresslevel=6,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Yield the headers (with lower-case names) and block of each record in an uncompressed stream."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("Expected the start of a record")
        headers = _read_headers(stream)
        if not re.fullmatch("[0-9]{1,10}", headers.get("content-length", "")):
            raise FormatError("A record has no usable length")
        yield headers, _read_exactly(stream, int(headers["content-length"]))


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML page using chunked transfer encoding."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        head
        + b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def parse_response(block: bytes) -> tuple[int, bytes]:
    """Return the status code and body of an HTTP response, stripping any chunk sizes, extensions and trailers."""
    stream = io.BytesIO(block)
    if not (status_match := _STATUS_PATTERN.match(stream.readline())):
        raise FormatError("Expected an HTTP status line")
    is_chunked = (
        _read_headers(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return int(status_match[1]), (
        b"".join(_read_chunks(stream)) if is_chunked else stream.read()
    )


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return
        yield _read_exactly(stream, size)
        if stream.readline().strip():
            raise FormatError("A chunk is longer than it says")
    raise FormatError("Expected the size of a chunk")


def _read_headers(stream: BinaryIO) -> Headers:
    """Read header fields up to a blank line. A line that starts with whitespace continues the previous field."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).rstrip(_CRLF).decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise FormatError("The data ends early")
    return content
