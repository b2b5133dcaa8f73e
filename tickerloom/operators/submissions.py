"""Parse full submission files, which bundle a report with its exhibits and encoded attachments."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    rpad,
    split,
    substring,
    transform,
    translate,
    try_to_binary,
    unbase64,
    unhex,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions.binding import let
from tickerloom.functions.text import WHITESPACE_CLASS, strip

_LINE = r"[^\n]*+\n"
_DOCUMENT = r"(?md)^<DOCUMENT>.*+(?:\n(?!</?DOCUMENT>).*+)*+"
_BODY = rf"\A(?:(?!<TEXT>){_LINE})*+<TEXT>{_LINE}((?:(?!</TEXT>){_LINE})*+)</TEXT>"
_BEGIN = rf"\A[{WHITESPACE_CLASS}]*+(?<![^\n])(begin(?:-base64)?+)(?=\s){_LINE}"

# Both encodings store six bits per character. In uuencode, both space and backtick encode zero.
_UU_ALPHABET = "".join(map(chr, range(32, 97)))
_BASE64_ALPHABET = f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/A"


def unpack(submissions: DataFrame) -> DataFrame:
    """Explode `raw_text` into one row per document: `doc_pos`, `doc_type`, `file_name`, `content`.

    `encoding` is 'text', 'uuencode' or 'base64', and `content` holds the decoded bytes. Truncated or
    incorrectly encoded documents are marked 'damaged' with null content; the rest are unaffected.
    """
    passthrough_cols = submissions.drop("raw_text").columns
    documents = posexplode(regexp_extract_all("raw_text", lit(_DOCUMENT), 0))
    df = submissions.select(*passthrough_cols, documents.alias("doc_pos", "document"))
    df = with_column_once(df, "body", _first("document", _BODY))
    df = with_column_once(df, "begin", _first("body", _BEGIN))
    is_uuencoded = col("begin") == "begin"
    is_base64 = col("begin") == "begin-base64"
    content = (
        when(is_uuencoded, let(_extract_encoded_lines("end"), _uudecode))
        .when(is_base64, let(_extract_encoded_lines("===="), _base64_decode))
        .otherwise(col("body").cast("binary"))
    )
    encoding = (
        when(isnull("content"), "damaged")
        .when(is_uuencoded, "uuencode")
        .when(is_base64, "base64")
        .otherwise("text")
    )
    return with_column_once(df, "content", content).select(
        *passthrough_cols,
        "doc_pos",
        strip(_first("document", "(?md)^<TYPE>(.*+)")).alias("doc_type"),
        strip(_first("document", "(?md)^<FILENAME>(.*+)")).alias("file_name"),
        encoding.alias("encoding"),
        "content",
    )


def _first(text_col: str, pattern: str, group: int = 1) -> Column:
    """Return a capture group of the first match, or null (rather than '') if there is no match."""
    return get(regexp_extract_all(text_col, lit(pattern), group), 0)


def _extract_encoded_lines(end_marker: str) -> Column:
    return _first(
        "body", rf"{_BEGIN}((?:(?!{end_marker}\n){_LINE})*+){end_marker}\n", 2
    )


def _base64_decode(lines: Column) -> Column:
    decoded = try_to_binary(replace(lines, lit("\n")), lit("base64"))
    return when(lines.rlike(r"\A[A-Za-z0-9+/=\n]*+\z"), decoded)


def _uudecode(lines: Column) -> Column:
    def decode_line_to_hex(line: Column) -> Column:
        """Decode a length-prefixed line to hex, restoring any stripped trailing spaces."""
        num_bytes = pmod(F.ascii(line) - 32, lit(64))
        width = 4 * ceil(num_bytes / 3).cast("int")
        sextets = rpad(substring(line, 2, width), width, " ")
        decoded = unbase64(translate(sextets, _UU_ALPHABET, _BASE64_ALPHABET))
        return F.hex(substring(decoded, 1, num_bytes))

    hex_chunks = transform(array_remove(split(lines, "\n"), ""), decode_line_to_hex)
    return when(lines.rlike(r"\A[ -`\n]*+\z"), unhex(array_join(hex_chunks, "")))
