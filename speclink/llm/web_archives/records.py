"""Encode and decode individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Mapping

from speclink.llm.web_archives.zip_directory import GZIP

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_HEADER = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, following web archive convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(fields: Mapping[str, str], content_block: bytes) -> bytes:
    """Encode a record as a standalone gzip member to allow random access."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(content_block),
        content_block,
    )
    return gzip.compress(record, compresslevel=3, mtime=0)


def decode_record(data: bytes) -> dict:
    """Parse a plain or gzipped record into column values, splitting HTTP messages into headers and raw payload."""
    header, _, body = (
        zlib.decompress(data, GZIP) if data.startswith(b"\x1f\x8b") else data
    ).partition(_BLANK_LINE)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("its index points at something other than a whole WARC record")

    http_head, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        separator = _END_OF_HTTP_HEAD.search(payload)
        http_head = payload[: separator.start()]
        payload = payload[separator.end() :]
    status_match = _HTTP_STATUS.match(http_head)
    has_payload = fields.get("warc-type") != REVISIT
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": fields.get(PAGE_ID_HEADER.lower()),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_status": status_match and int(status_match[1]),
        "http_head": http_head.decode("latin-1"),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload_digest": payload_digest(payload) if has_payload else None,
        "payload_bytes": len(payload) if has_payload else None,
        "payload": payload if has_payload else None,
    }
