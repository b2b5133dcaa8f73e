"""Serialize and parse individual WARC 1.1 `response` and `revisit` records."""

import base64
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def target_uri(page_id: int, url: str | None) -> str:
    """Return the WARC target URI, escaping spaces and control characters so it stays one token."""
    return (
        _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def format_record(page: dict, date: str, compression: int) -> bytes:
    """Serialize a page as a WARC record in a single gzip member.

    If `refers_to` is set, the record is a revisit and omits the payload.
    """
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    return gzip.compress(
        _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compression,
        mtime=0,
    )


def parse_record(data: bytes) -> dict:
    """Parse an optionally gzipped record into `RECORD_SCHEMA` fields, raising if it is corrupt.

    A revisit has no `payload`, so its size and digest are read from its headers.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    warc_headers, body = _parse_headers(data)
    if not data.startswith(b"WARC/") or len(body) < int(warc_headers["content-length"]):
        raise ValueError("The bytes are not a whole WARC record")
    http_headers = {}
    payload = body[: int(warc_headers["content-length"])]
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    digest = _parse_sha1_digest(warc_headers.get("warc-payload-digest", ""))
    if warc_headers["warc-type"] == "revisit":
        size = http_headers.get("content-length", "")
        payload = None
        size = int(size) if size.isdecimal() else None
    else:
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
        if (
            expected_digest not in (None, digest)
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError(
                f"The payload of {warc_headers['warc-record-id']} fails its digest"
            )
    return {
        "record_id": warc_headers["warc-record-id"],
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_sha1_digest(digest_header: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to lowercase hex. Return None for other algorithms."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None
