"""Serialise and parse WARC 1.1 records, each stored as an independently readable gzip member."""

from __future__ import annotations

import gzip
import zlib
from urllib.parse import quote

# Defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"

_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 2


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def pack_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with no payload."""
    is_revisit = page["record_type"] == "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["original_id"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header(_VERSION, fields) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def unpack_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, with lowercase names, and its HTTP payload.

    Raises ValueError if the bytes are not one complete, valid record.
    """
    try:
        header, _, body = zlib.decompress(member, wbits=31).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    version, *lines = header.decode(errors="replace").split("\r\n")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in field_parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("damaged WARC record: wrong version line or length")
    return fields, body[:length].partition(_BLANK_LINE)[2]
