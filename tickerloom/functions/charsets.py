"""Charset detection and decoding for raw HTML bytes."""

import codecs
import re
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickerloom.functions.markup import iter_start_tags

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# Registered names of the charsets that a page may declare. UTF-16 is excluded because a page
# whose meta tag is readable as ASCII cannot be UTF-16.
_SUPPORTED_CHARSETS = (
    *"utf-8 us-ascii ibm866 koi8-r koi8-u macintosh tis-620".split(),
    *"big5 euc-jp euc-kr gb18030 gb2312 gbk iso-2022-jp shift_jis".split(),
    *(f"iso-8859-{n}" for n in range(1, 17) if n != 12),
    *(f"windows-{n}" for n in range(1250, 1259)),
)
_CHARSET_BY_CODEC = {codecs.lookup(name).name: name for name in _SUPPORTED_CHARSETS}
# Pages that declare one of these charsets often use the superset that browsers decode them with.
_CHARSET_SUPERSETS = {
    "us-ascii": "cp1252",
    "iso-8859-1": "cp1252",
    "iso-8859-9": "cp1254",
    "tis-620": "cp874",
    "euc-kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}
_CONTENT_TYPE_CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.IGNORECASE)
_DECODED_PAGE_TYPE = pa.struct(dict.fromkeys(("encoding", "html", "flaw"), pa.string()))


class DecodedPage(NamedTuple):
    """A page's encoding and text. `flaw` is 'unknown_charset', 'undecodable_bytes' or None."""

    encoding: str
    html: str
    flaw: str | None = None


def decode_page_column(data: Column | str) -> Column:
    """Apply `decode_page` to a binary column, returning a struct, or null for null input."""

    @arrow_udf("encoding string, html string, flaw string")
    def decode(pages: pa.Array) -> pa.Array:
        decoded = [
            None if page is None else decode_page(page) for page in pages.to_pylist()
        ]
        return pa.array(decoded, _DECODED_PAGE_TYPE)

    return decode(data)


def decode_page(data: bytes) -> DecodedPage:
    """Decode a page using its byte order mark, or else the first meta tag with a known charset.

    Falls back to UTF-8 if the bytes are valid UTF-8, and to windows-1252 otherwise. Undecodable
    bytes are replaced with U+FFFD.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if data.startswith(bom):
            return _decode(data.removeprefix(bom), encoding)
    issue = None
    if b"charset" in data.lower():
        for label in filter(
            None,
            map(_get_declared_charset, iter_start_tags(data.decode("latin-1"), "meta")),
        ):
            with suppress(LookupError, ValueError):
                return _decode(data, _CHARSET_BY_CODEC[codecs.lookup(label).name])
            issue = "unknown_charset"
    with suppress(UnicodeError):
        return DecodedPage("utf-8", data.decode(), issue)
    return _decode(data, "windows-1252", issue)


def _get_declared_charset(meta: dict[str, str]) -> str | None:
    if "charset" in meta:
        return meta["charset"].strip(" /")
    match = _CONTENT_TYPE_CHARSET.search(meta.get("content", ""))
    return (
        match[1]
        if match and meta.get("http-equiv", "").lower() == "content-type"
        else None
    )


def _decode(data: bytes, encoding: str, issue: str | None = None) -> DecodedPage:
    codec = _CHARSET_SUPERSETS.get(encoding, encoding)
    try:
        return DecodedPage(encoding, data.decode(codec), issue)
    except UnicodeError:
        return DecodedPage(
            encoding, data.decode(codec, "replace"), issue or "undecodable_bytes"
        )
