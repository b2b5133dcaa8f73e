"""Tests for decoding raw page bytes. All pages, including the malformed ones, are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import rows
from tests.rows import append_to_landing, values
from tickerloom.functions.charsets import decode_page

PAGES = {
    "1.html": "<p>Börse €</p>".encode(),
    "day/2.html": "<p>Börse €</p>".encode("utf-16"),
    "3.htm": "<meta charset=latin9><p>Börse €</p>".encode("iso-8859-15"),
    "4.html": "<meta charset=klingon><p>Börse €</p>".encode("cp1252"),
}


def make_request_log(*request_ids):
    request = dict(fetched_at="2025-06-02T09:00:00", http_status=200)
    return "".join(
        json.dumps(request | dict(request_id=n, url=f"u{n}")) + "\n"
        for n in request_ids
    )


@pytest.mark.parametrize(
    ("head", "text", "encoding"),
    [
        ("", "", "utf-8"),
        ("", "é 東", "utf-8"),
        ("", "é €", "windows-1252"),
        ("\ufeff<meta charset=koi8-r>", "é", "utf-8"),
        ("\ufeff", "é 😀", "utf-16le"),
        ("\ufeff", "é 😀", "utf-16be"),
        ("<META name='a>b' CharSet = ' L9 '/>", "€", "iso-8859-15"),
        (
            "<meta content='text/html; charset=cp1251' http-equiv=Content-Type>",
            "Ж",
            "windows-1251",
        ),
        ("<meta charset=Shift_JIS/><meta charset=koi8-r>", "東京", "shift_jis"),
        (" " * 5000 + "<meta charset=rot13><meta charset=koi8-r>", "Ж", "koi8-r"),
        (
            "<!-- <meta charset=koi8-r> --><script>'<meta charset=gbk>'</script>",
            "é",
            "utf-8",
        ),
        ("<meta name=note content='charset=koi8-r'><metal charset=gbk>", "é", "utf-8"),
    ],
    ids=lambda value: value.strip()[:20],
)
def test_encoding_is_detected_from_bytes(head, text, encoding):
    page = head + text
    assert decode_page(page.encode(encoding)) == (
        encoding,
        page.removeprefix("\ufeff"),
        None,
    )


def test_malformed_pages_use_best_effort_decoding():
    assert decode_page(b"<meta charset=utf-16>\xe9")[::2] == (
        "windows-1252",
        "unknown_charset",
    )
    assert decode_page(b"\xff\xfea\x00b") == (
        "utf-16le",
        "a\ufffd",
        "undecodable_bytes",
    )
    assert decode_page(b"<meta charset=latin1>\x80").html.endswith("€")


@given(
    st.sampled_from([b"", b"\xfe\xff", b"<meta charset=", b"<meta charset=big5>"]),
    st.binary(),
)
def test_arbitrary_bytes_decode_to_valid_unicode(head, data):
    decode_page(head + data + b">").html.encode()
