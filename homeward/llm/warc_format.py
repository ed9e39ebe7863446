"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import string
import zlib
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_PREFIX = "sha256:"
PLACEHOLDER_URL = "about:blank"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + _BLANK_LINE
)


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is a valid header value."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def serialize_record(
    headers: Mapping[str, str],
    payload_size: int,
    payload: bytes,
    compression_level: int,
) -> bytes:
    """Build a gzipped record of an HTTP response with Content-Length ``payload_size``. Revisits omit the payload."""
    block = _HTTP_HEADER_TEMPLATE % payload_size + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header_text.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(gzip_member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Return a record's headers, keyed by lower-case name, and its payload. Raise ``ValueError`` if it is corrupt."""
    try:
        raw_headers, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError("a WARC record is not a whole gzip member") from error
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/1.") or body[content_length:] != _BLANK_LINE:
        raise ValueError("a WARC record has no version or the wrong length")
    return headers, body[:content_length].partition(_BLANK_LINE)[2]
