"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A response record, or a revisit record that references one instead of storing a ``payload``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload in both cases.
    """

    page_id: int | None
    record_id: str
    record_type: str
    target_uri: str
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest, encoded with :func:`encode_digest`."""
    return encode_digest(hashlib.sha1(payload).digest())


def encode_digest(sha1: bytes) -> str:
    """Encode a digest as uppercase base32, the convention for web archives."""
    return base64.b32encode(sha1).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode the URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode(record: Record, date: str) -> bytes:
    """Serialize and compress a record. Page ids are stored in two extension fields."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": record.target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if record.record_type == "revisit" else None,
        "WARC-Refers-To": record.refers_to_record,
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_header(_VERSION, warc_headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode(gzip_member: bytes) -> Record:
    """Decode a record from one gzip member. Raise an error on a length or digest mismatch."""
    version, warc_headers, body = _parse_header(gzip.decompress(gzip_member))
    length = int(warc_headers["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    _, http_headers, payload = _parse_header(body[:length])
    is_response = warc_headers["WARC-Type"] == "response"
    page_id = warc_headers.get("Page-ID")
    refers_to = warc_headers.get("Refers-To-Page-ID")
    expected = int(http_headers["Content-Length"]), warc_headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    if is_response and (len(payload), digest(payload)) != expected:
        raise ValueError("the payload does not have its stated length and digest")
    return Record(
        page_id and int(page_id),
        warc_headers["WARC-Record-ID"],
        warc_headers["WARC-Type"],
        warc_headers["WARC-Target-URI"],
        refers_to and int(refers_to),
        warc_headers.get("WARC-Refers-To"),
        *expected,
        payload if is_response else None,
    )


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = header.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body
