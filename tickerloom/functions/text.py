"""Column functions for whitespace normalization, tokenization and character decoding."""

from collections.abc import Callable
from typing import AnyStr

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from tickerloom.functions.binding import let

# Unicode whitespace, including the no-break space and U+001C to U+001F. Spark's `trim` removes only
# the ASCII space, and Java's `\s` matches only six characters.
WHITESPACE_CLASS = r"\s\x1c-\x1f\x85\p{Z}"

WORD = "[A-Za-z]+"

# Matches well-formed multi-byte UTF-8 sequences (RFC 3629) in a string with one character per byte.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(
        text, rf"(?s)\A[{WHITESPACE_CLASS}]*+(.*[^{WHITESPACE_CLASS}])?", 1
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # Most separators are already a single space. Skipping them avoids most of the copying.
    return trim(regexp_replace(text, f"(?! ?[!-~])[{WHITESPACE_CLASS}]++", " "))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first value that is neither null nor ''. Whitespace counts as non-empty."""
    return coalesce(*(nullif(text, lit("")) for text in texts))


def extract_ascii_words(text: Column | str) -> Column:
    """Extract maximal runs of ASCII letters, preserving order and case. Returns [] for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of ASCII letters."""
    return array_remove(
        split(lower(array_join(extract_ascii_words(text), " ")), " "), ""
    )


def phrases(text: Column | str, length: int) -> Column:
    """Return the distinct word n-grams of the given `length`."""

    def build_ngrams(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - length + 1, lit(0)))
        return transform(
            start_tokens,
            lambda _, i: concat_ws(" ", *(get(tokens, i + k) for k in range(length))),
        )

    return array_distinct(let(words(text), build_ngrams))


def decode_utf8(data: Column | str) -> Column:
    """Decode UTF-8, dropping invalid bytes but preserving any correctly encoded U+FFFD."""
    data = col(data) if isinstance(data, str) else data
    valid_bytes = regexp_replace(
        decode(data, "ISO-8859-1"),
        rf"(?=[\x80-\xFF])(?:({_UTF8_SEQUENCE})|[\x80-\xFF])",
        "$1",
    )
    text = data.cast("string")
    return when(is_valid_utf8(text), text).otherwise(
        encode(valid_bytes, "ISO-8859-1").cast("string")
    )


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def map_texts(convert: Callable[[AnyStr], str | None], text: Column | str) -> Column:
    """Apply a Python function to a column's non-null strings or bytes using a pandas UDF."""

    def convert_batch(texts: pd.Series) -> pd.Series:
        return texts.map(convert, na_action="ignore")

    return pandas_udf(convert_batch, "string")(text)
