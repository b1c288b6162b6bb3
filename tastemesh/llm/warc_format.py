"""WARC 1.1 format: serialize the three records of a capture and parse arbitrary archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

GZIP_FIRST_BYTE = b"\x1f"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}
UNKNOWN_URI = "about:blank"
PAGE_ID_FIELD = "page-id"


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f<>\s]", lambda match: quote(match[0]), url or UNKNOWN_URI
    )


def _build_gzip_member(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + BLANK_LINE, 1, GZIP_WINDOW)


def serialize_capture(date: str, capture: Mapping) -> bytes:
    """Serialize a page's request, response or revisit, and metadata records as one gzip member each.

    ``capture`` contains ``record_id``, ``page_id``, ``url`` and ``payload``. For a revisit, ``original``
    replaces the payload and holds the original's ``record_id``, ``url``, ``n_bytes`` and ``sha1``.
    """
    record_id = uuid.UUID(capture["record_id"])
    uri = _escape_uri(capture["url"])
    original = capture["original"]

    def build_headers(warc_type: str, content_type: str) -> dict[str, str]:
        is_auxiliary = warc_type in ("request", "metadata")
        warc_id = uuid.uuid5(record_id, warc_type) if is_auxiliary else record_id
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": f"<{warc_id.urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        link = {"WARC-Concurrent-To": f"<{record_id.urn}>"} if is_auxiliary else {}
        return fields | link | {"Content-Type": content_type}

    response_headers = build_headers(
        "revisit" if original else "response", "application/http;msgtype=response"
    )
    if original:
        payload = b""
        n_bytes = original["n_bytes"]
        digest = base64.b32encode(original["sha1"]).decode()
        response_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        response_headers["WARC-Refers-To"] = f"<urn:uuid:{original['record_id']}>"
        response_headers["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        response_headers["WARC-Refers-To-Date"] = date
    else:
        payload = capture["payload"]
        n_bytes = len(capture["payload"])
        digest = payload_digest(capture["payload"])
    response_headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    host, target = re.match(r"(?:[^:/?#]+:)?(?://([^/?#]*))?/?([^#]*)", uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    metadata = (
        ""
        if capture["page_id"] is None
        else f"{PAGE_ID_FIELD}: {capture['page_id']}\r\n"
    )
    return (
        _build_gzip_member(
            build_headers("request", "application/http;msgtype=request"),
            request.encode(),
        )
        + _build_gzip_member(response_headers, http_head.encode() + payload)
        + _build_gzip_member(
            build_headers("metadata", "application/warc-fields"), metadata.encode()
        )
    )


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    """Read header fields up to the next blank line and return their values keyed by lowercase name."""
    fields, values = {}, [""]
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def _parse_record(headers: Mapping[str, list[str]], block: bytes) -> dict:
    def get_header(name: str) -> str | None:
        return headers[name][0].strip("<>") if name in headers else None

    content_type = (get_header("content-type") or "").lower()
    http_head = None
    payload = block
    if content_type.startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "date": get_header("warc-date"),
        "target_uri": get_header("warc-target-uri"),
        "concurrent_to": [
            value.strip("<>") for value in headers.get("warc-concurrent-to", [])
        ],
        "refers_to": get_header("warc-refers-to"),
        "stated_digest": get_header("warc-payload-digest"),
        "http_head": http_head,
        "fields": (
            _read_fields(io.BytesIO(block))
            if content_type == "application/warc-fields"
            else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": (
            payload_digest(payload)
            if get_header("warc-type") in ("response", "resource")
            else None
        ),
    }


class _ChunkedStream(io.RawIOBase):
    """A readable stream over consecutive byte chunks that buffers one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(unread))
        buffer[:n_bytes], self._unread = unread[:n_bytes], unread[n_bytes:]
        return n_bytes


def parse_archive(name: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive, framed by their ``Content-Length`` headers.

    ``chunks`` may be split at any byte offset. Raises ``ValueError`` if the archive is malformed or truncated.
    """
    stream = io.BufferedReader(_ChunkedStream(chunks))
    if stream.peek(1).startswith(GZIP_FIRST_BYTE):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            headers = _read_fields(stream)
            if not version.startswith(b"WARC/") or not REQUIRED_FIELDS <= set(headers):
                raise ValueError(f"no record starts at {version[:40]!r}")
            length = int(headers["content-length"][0])
            block = stream.read(length)
            if len(block) != length:
                raise ValueError("the last record is cut off")
            yield _parse_record(headers, block)
    except (EOFError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{name} is not a whole WARC file: {error}") from error
