"""Executor-side helpers to serialize WARC records (WARC 1.1, ISO 28500) and scan byte ranges for them."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (b"\x1f\x8b\x08", *_VERSIONS))))
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**13


class UnreadableRecordError(Exception):
    """Raised when a record is malformed or truncated."""


@dataclass(frozen=True, slots=True)
class Record:
    """An archive byte range from ``offset`` to ``end``: an uncompressed record, a gzip member or unreadable data."""

    offset: int
    end: int
    readable: bool = False
    page_id: int | None = None
    url: str | None = None


def build_gzipped_record(
    page_id: int | None, url: str | None, block: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WBITS
    )


def scan_records(stream: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records and unreadable ranges that begin in ``[start, stop)``. The last record may end past ``stop``.

    After corrupt data, the scan resumes at the next complete record. Content blocks are not held in memory.
    """
    prev_end = pos = start
    while pos < stop:
        stream.seek(pos)
        match = _RECORD_START.search(stream.read(_READ_CHUNK_BYTES + len(_VERSIONS[0])))
        if not match or match.start() >= _READ_CHUNK_BYTES:
            pos += _READ_CHUNK_BYTES
        elif (pos := pos + match.start()) < stop and (
            record := _read_record_at(stream, pos)
        ):
            if pos > prev_end:
                yield Record(prev_end, pos)
            yield record
            prev_end = pos = record.end
        else:
            pos += 1
    if prev_end < stop:
        yield Record(prev_end, stop)


def iter_pages(
    stream: BinaryIO, record: Record
) -> Iterator[tuple[int | None, str | None, str]]:
    """Yield the page ID, URL and decoded text of each resource or HTTP response in a readable record."""
    for headers, block in _iter_entries(stream, record.offset, with_blocks=True):
        warc_type = headers.get("warc-type")
        content_type = headers.get("content-type", "")
        if warc_type == "response" and block.startswith(b"HTTP/"):
            yield *_identity(headers), _decode_body(*_extract_http_body(block))
        elif warc_type == "resource":
            yield *_identity(headers), _decode_body(block, content_type)


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the stream's current position. At EOF, the stream is left at the member's end."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self.inflater.eof:
            if not (
                compressed := self.inflater.unconsumed_tail
                or self.stream.read(_READ_CHUNK_BYTES)
            ):
                raise UnreadableRecordError
            decompressed = self.inflater.decompress(compressed, len(buffer))
            self.stream.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record_at(stream: BinaryIO, offset: int) -> Record | None:
    first_headers = None
    try:
        for headers, _ in _iter_entries(stream, offset):
            first_headers = first_headers or headers
    except (UnreadableRecordError, zlib.error):
        return None
    return first_headers and Record(
        offset, stream.tell(), True, *_identity(first_headers)
    )


def _iter_entries(
    stream: BinaryIO, offset: int, with_blocks: bool = False
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for the uncompressed record at ``offset``, or each record in the gzip member there.

    An archive that was gzipped as a whole is a single member.
    """
    stream.seek(offset)
    is_uncompressed = stream.read(1) == b"W"
    stream.seek(offset)
    if is_uncompressed:
        yield _read_entry(stream, with_blocks)
        return
    member_reader = io.BufferedReader(_GzipMemberReader(stream), 8 * _READ_CHUNK_BYTES)
    while member_reader.peek(1):
        yield _read_entry(member_reader, with_blocks)


def _read_entry(stream: BinaryIO, with_block: bool) -> tuple[dict[str, str], bytes]:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        raise UnreadableRecordError
    lines = []
    while (line := stream.readline()) != b"\r\n":
        if not line.endswith(b"\r\n") or not (b":" in line or line[:1].isspace()):
            raise UnreadableRecordError
        lines.append(line)
    headers, block = _parse_headers(lines), b""
    if not re.fullmatch("[0-9]{1,12}", headers.get("content-length", "")):
        raise UnreadableRecordError
    length = int(headers["content-length"])
    if with_block:
        block = stream.read(length)
    elif stream.seekable():
        stream.seek(min(stream.tell() + length, stream.raw.size()))
    else:
        while length and (skipped := stream.read(min(length, 8 * _READ_CHUNK_BYTES))):
            length -= len(skipped)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise UnreadableRecordError
    return headers, block


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r\n") for name, _, value in fields}


def _identity(headers: dict[str, str]) -> tuple[int | None, str | None]:
    raw_id = headers.get("page-id", "")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
    )
    return int(raw_id) if is_valid_id else None, headers.get("warc-target-uri")


def _extract_http_body(response: bytes) -> tuple[bytes, str]:
    """Return the body and content type of an HTTP response.

    Dechunking and decompression are best-effort, because crawlers often decode the body but keep the encoding header.
    """
    head, *rest = re.split(rb"\r?\n\r?\n", response, maxsplit=1)
    headers = _parse_headers(head.splitlines()[1:])
    body = b"".join(rest)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        chunk_header_re = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)(?:;.*)?\r\n")
        chunks = []
        pos = 0
        while (size_match := chunk_header_re.match(body, pos)) and pos < len(body):
            pos = min(len(body), size_match.end() + int(size_match[1], 16))
            chunks.append(body[size_match.end() : pos])
        body = b"".join(chunks) if chunks else body
    if re.search("gzip|deflate", headers.get("content-encoding", "").lower()):
        with suppress(zlib.error):
            body = zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(body)
    return body, headers.get("content-type", "")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode with the charset declared in the header, or else at the start of the page, falling back to UTF-8."""
    if charset_match := re.search(
        r"""(?i)charset=["']?([\w-]+)""",
        f"{content_type} {body[:1_024].decode('latin-1')}",
    ):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset_match[1], errors="replace").encode().decode()
    return body.decode(errors="replace")
