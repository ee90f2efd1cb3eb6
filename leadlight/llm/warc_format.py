"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_MAGIC = b"\x1f\x8b"


class FramingError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, as stored in archives. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(header.encode() + block + 2 * _LINE_END, level=1, wbits=31)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise FramingError("a record does not start with a WARC version")
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = _parse_fields(header_lines)
            length = parse_int64(fields.get("content-length"))
            if (
                length is None
                or length < 0
                or len(block := _read_in_chunks(stream, length)) < length
            ):
                raise FramingError("a record is cut short or has no length")
            yield fields, block
    except (EOFError, OSError, zlib.error) as error:
        raise FramingError(f"broken compression: {error}") from error


def parse_int64(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        return int(value)
    return None


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize a chunked HTTP response, or only its headers if the payload is None (stored in another record)."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes) -> bytes:
    """Extract the payload of an HTTP response, decoding chunked transfer encoding if present."""
    if not (header_end := _HEADER_END_PATTERN.search(block)):
        raise FramingError("the HTTP head does not end")
    fields = _parse_fields(block[: header_end.start()].splitlines()[1:])
    if not fields.get("transfer-encoding", "").lower().endswith("chunked"):
        return block[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(block, offset):
        if (size := int(size_line[1], 16)) == 0:
            return b"".join(chunks)
        offset = size_line.end() + size + len(_LINE_END)
        if block[offset - len(_LINE_END) : offset] != _LINE_END:
            break
        chunks.append(block[size_line.end() : size_line.end() + size])
    raise FramingError("broken chunked framing")


def _read_in_chunks(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the archive holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (b" ", b"\t") and name in fields:
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            key, _, value = line.partition(b":")
            name = key.strip().lower().decode(errors="replace")
            fields[name] = value.strip().decode(errors="replace")
    return fields
