"""Serialize and parse individual WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_HEADER = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_DIGITS = re.compile("[0-9]{1,19}")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and percent-encoding line breaks in values."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(
    stream: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the fields and block of each record in a file streamed in chunks of any size.

    Blocks are delimited by Content-Length, so they may contain arbitrary bytes. Malformed or truncated input
    yields a block of None with any fields that could be parsed, and parsing resumes at the next record.
    """
    chunks = iter(stream)
    buffer = bytearray()
    is_complete = True

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while not (header := _RECORD_HEADER.search(buffer)) and read_more():
            pass
        # Leftover bytes after a malformed record belong to that record, so they are not reported again.
        if is_complete and buffer[: header.start() if header else None].strip():
            yield {}, None
        if not header:
            return
        fields = _parse_fields(header[1])
        start = header.end()
        length = parse_int64(fields.get("content-length"))
        end = start + (length or 0)
        while len(buffer) < end + len(_BLANK_LINE) and read_more():
            pass
        is_complete = (
            length is not None and buffer[end : end + len(_BLANK_LINE)] == _BLANK_LINE
        )
        yield fields, bytes(buffer[start:end]) if is_complete else None
        del buffer[: end + len(_BLANK_LINE) if is_complete else start]


def parse_int64(text: str | None) -> int | None:
    """Parse a string of digits, returning None if it is invalid or overflows a signed 64-bit integer."""
    return (
        int(text) if text and _DIGITS.fullmatch(text) and int(text) < 1 << 63 else None
    )


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def extract_response_payload(response: bytes) -> bytes | None:
    """Return the HTTP body without chunked framing, extensions or trailers, or None if the framing is malformed."""
    header, _, body = response.partition(_BLANK_LINE)
    if (
        not _parse_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    return None


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lower-case name."""
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}
