"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

HTTP_CONTENT_TYPE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without its trailing blank line, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive.

    Field names are lowercased. The block is None if the record is truncated or has no valid length.
    Corrupt gzip data yields a final ``({}, None)``. Bytes between records are skipped.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if _VERSION_LINE.fullmatch(line):
                fields = _read_fields(stream)
                length = parse_int64(fields.get("content-length"))
                block = (
                    stream.read(length)
                    if length is not None and 0 <= length < 2**31
                    else b""
                )
                yield fields, block if len(block) == length else None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def parse_int64(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize ``payload`` as an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes) -> bytes | None:
    """Return the HTTP response body with any chunked encoding removed, or None if malformed."""
    header, separator, body = block.partition(BLANK_LINE)
    if not separator:
        return None
    if not _IS_CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[size_line.end() : end])
        offset = end + len(CRLF)
    return None


def _read_fields(stream) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
