"""HTML sanitisation and encoding repair for feed text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from tickerloom.functions.markup import ATTRIBUTES
from tickerloom.functions.text import map_texts

# Formatting tags allowed in a summary, and elements that are removed along with their content.
SAFE_TAGS = """
    a b blockquote br code em h1 h2 h3 h4 h5 h6 i li ol p pre strong sub sup table td th tr u ul
""".split()
ACTIVE_ELEMENTS = "applet iframe noscript object script style svg template".split()

_ACTIVE_CONTENT = (
    rf"(?is)<!--.*?(?:-->|\z)"
    rf"|<({'|'.join(ACTIVE_ELEMENTS)})(?=[\s/>]){ATTRIBUTES}.*?(?:</\1\s*+>|\z)"
)
_TAG = rf"<[/!?]?[A-Za-z]{ATTRIBUTES}>"
# An unterminated tag is treated as text through the end of the input.
_HTML_TOKEN = rf"{_TAG}?|<|[^<]++"
_WEB_LINK = r"""(?is)\A<a\s(?:[^>]*?\s)?href\s*=\s*["']?(https?://[^\s"'<>]+)"""
_SAFE_TAG = rf"(?i)\A<(/?(?:{'|'.join(SAFE_TAGS)}))[\s/>]"

# Maps characters misdecoded as Windows-1252 or Latin-1 back to their original bytes (128-255).
_CHAR_TO_BYTE = {
    character: byte
    for byte in range(0x80, 0x100)
    for character in chr(byte) + bytes([byte]).decode("cp1252", "ignore")
}
_CONTINUATION_CHAR = f"[{''.join(character for character, byte in _CHAR_TO_BYTE.items() if byte < 0xC0)}]"
# Match two-byte sequences only for Latin, Greek and Cyrillic letters. Others, like the
# end of “CAFÉ”, are more likely to be valid text than mojibake.
_MOJIBAKE = re.compile(
    f"[\xc2-\xc5\xce-\xd1]{_CONTINUATION_CHAR}|[\xe0-\xef]{_CONTINUATION_CHAR}{{2}}|\xf0{_CONTINUATION_CHAR}{{3}}"
)


def sanitise_html(fragment: Column | str) -> Column:
    """Sanitise HTML, keeping only text, basic formatting tags and HTTP(S) links.

    Allowed tags are rebuilt rather than filtered, so no other input attribute reaches the output.
    """

    def sanitise_token(token: Column) -> Column:
        url = regexp_extract(token, _WEB_LINK, 1)
        tag_name = regexp_extract(token, _SAFE_TAG, 1)
        return (
            when(~token.rlike(rf"\A{_TAG}"), replace(token, lit("<"), lit("&lt;")))
            .when(url != "", format_string('<a href="%s">', url))
            .when(tag_name != "", format_string("<%s>", lower(tag_name)))
        )

    tokens = regexp_extract_all(
        regexp_replace(fragment, _ACTIVE_CONTENT, ""), lit(_HTML_TOKEN), 0
    )
    return array_join(transform(tokens, sanitise_token), "")


def repair_encoding(text: Column | str) -> Column:
    """Fix UTF-8 misdecoded as Windows-1252 or Latin-1, as in 'BÃ¶rse'. Other text is unchanged."""
    return map_texts(lambda value: _MOJIBAKE.sub(_decode_mojibake, value), text)


def _decode_mojibake(misread: re.Match[str]) -> str:
    try:
        return bytes(map(_CHAR_TO_BYTE.get, misread[0])).decode()
    except UnicodeDecodeError:
        return misread[0]
