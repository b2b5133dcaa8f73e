"""Readers for raw provider responses, stored as one file per request.

Responses do not include request metadata, so it is encoded in the file name::

    <fetch id>_<UTC time>_<subject>.<suffix>        4711_20250603T090500_ACME.json

The timestamp may have six fractional digits. The subject is the ticker, percent-encoded where
needed; for a feed it is `<feed id>` or `<feed id>_<ticker>`. Files may be in any subfolder.
Files are listed first, so a job can prune them by name before reading. Every file that is read
either produces rows or is rejected with a reason.
"""

import codecs
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    try_url_decode,
    upper,
    when,
)

from tickerloom.execution import materialize, with_column_once
from tickerloom.functions.files import read_file_content
from tickerloom.functions.text import decode_utf8, first_non_empty, map_texts
from tickerloom.sources.listing import list_all_files, repartition_by_path
from tickerloom.store.files import Folder

# Maps each price history column to its CSV header. The last two are optional.
BAR_HEADERS = {
    "bar_time": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}
_REQUIRED_HEADER_COUNT = len(BAR_HEADERS) - 2
_FILE_COLUMNS = ("fetch_id", "ticker", "fetched_at", "status")

_REQUEST_PREFIX_PATTERN = (
    r"\A(-?\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{6})?)_"
)
# Delimit the parsed fields with '/', which cannot occur in a file name.
_FILE_NAME_REPLACEMENT = "$1/$2-$3-$4T$5:$6:$7/$8"

_CSV_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_RECORD = rf"(?![\r\n\uFEFF]|\z){_CSV_CELL}(?:,{_CSV_CELL})*+"
_DECLARED_ENCODING = re.compile(rb"""\s*<\?xml[^>]*encoding\s*=\s*["']([\w.-]+)""")


class ReadResult(NamedTuple):
    """An input's parsed rows and rejected files. Rejects have a `reject_reason` and `raw` path."""

    rows: DataFrame
    unusable_files: Sequence[DataFrame] = ()


class LandingInput(NamedTuple):
    """A discovered input whose raw files have not been read yet.

    Attributes:
        index: A table's rows, or one row per raw file with the request metadata from its name.
        parse: Reads the files for the given index rows. Not needed for a table.
        misnamed: Raw files that match no request, each with a `reject_reason` and `raw` path.
    """

    index: DataFrame
    parse: Callable[[DataFrame], ReadResult] | None = None
    misnamed: Sequence[DataFrame] = ()

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy of this input with `filter_fn` applied to its index."""
        return self._replace(index=filter_fn(self.index))

    def open(self) -> ReadResult:
        df, rejected = (self.parse or ReadResult)(self.index)
        return ReadResult(df, [*self.misnamed, *rejected])


def read_quote_files(spark: SparkSession, folder: str) -> ReadResult:
    """Read a folder of JSON responses as `quote_payloads`. Empty files have a null payload."""
    return list_downloads(spark, folder, "quote_payloads").open()


def read_feed_files(spark: SparkSession, folder: str) -> ReadResult:
    """Read a folder of feed responses as `feed_documents`. Empty files have a null `rss_text`."""
    return list_downloads(spark, folder, "feed_documents").open()


def read_bar_files(spark: SparkSession, folder: str) -> ReadResult:
    """Read a folder of CSV price histories as `price_bars`."""
    return list_downloads(spark, folder, "price_bars").open()


def read_price_histories(spark: SparkSession, folder: str) -> ReadResult:
    """Read one row per CSV file: `path`, `fetch_id`, `ticker`, `fetched_at`, `status` and `bars`.

    Columns are matched by header, case-insensitively and in any order; extra columns are ignored.
    The status is 'empty', 'missing_column' or 'loaded'; only loaded files have bars. Invalid
    numbers are parsed as null, so malformed lines are validated like any other bar.
    """
    landing_input = list_downloads(spark, folder, "price_bars")
    return ReadResult(_read_histories(landing_input.index), landing_input.misnamed)


def list_downloads(spark: SparkSession, folder: str, input_name: str) -> LandingInput:
    """Recursively list a folder as a landing input. `input_name` must be a key of `FORMATS`."""
    return to_landing_input(
        with_request_metadata(
            list_all_files(spark, Folder(spark, folder).uri), input_name
        ),
        input_name,
    )


def with_request_metadata(files: DataFrame, input_name: str) -> DataFrame:
    """Add `fetch_id`, `fetched_at` and `subject` from the file name, or nulls if parsing fails."""
    pattern = rf"{_REQUEST_PREFIX_PATTERN}{FORMATS[input_name].ending}\z"
    parts = split(regexp_replace("name", pattern, _FILE_NAME_REPLACEMENT), "/")
    fetch_id, timestamp, subject = (get("parts", i) for i in range(3))
    request_columns = {
        "fetch_id": fetch_id.try_cast("bigint"),
        "fetched_at": timestamp.try_cast("timestamp_ntz"),
        "subject": try_url_decode(replace(upper(subject), lit("+"), lit("%2B"))),
    }
    return (
        with_column_once(files, "parts", parts)
        .withColumns(request_columns)
        .drop("parts")
    )


def to_landing_input(files: DataFrame, input_name: str) -> LandingInput:
    """Build the landing input for `input_name` from the output of `with_request_metadata`."""
    is_misnamed = expr("fetch_id IS NULL OR fetched_at IS NULL OR subject IS NULL")
    misnamed = files.filter(is_misnamed).selectExpr(
        "fetch_id",
        "subject AS ticker",
        "fetched_at",
        "'misnamed' AS reject_reason",
        "path AS raw",
    )
    return LandingInput(
        files.filter(~is_misnamed), FORMATS[input_name].parse, [misnamed]
    )


def _with_file_content(files: DataFrame) -> DataFrame:
    return repartition_by_path(files).withColumn(
        "content", read_file_content("file_uri")
    )


def _read_payloads(files: DataFrame) -> ReadResult:
    payloads = _with_file_content(files).select(
        "fetch_id",
        col("subject").alias("ticker"),
        "fetched_at",
        first_non_empty(decode_utf8("content")).alias("payload"),
    )
    return ReadResult(payloads)


def _read_feed_documents(files: DataFrame) -> ReadResult:
    subject_parts = split("subject", "_", 2)
    documents = _with_file_content(files).select(
        "fetch_id",
        get(subject_parts, 0).try_cast("bigint").alias("feed_id"),
        get(subject_parts, 1).alias("feed_ticker"),
        "fetched_at",
        first_non_empty(map_texts(_decode_feed, "content")).alias("rss_text"),
    )
    return ReadResult(documents)


def _read_bars(files: DataFrame) -> ReadResult:
    """Parse bars after exploding the lines, as Spark has no codegen for higher-order functions."""
    # Keep one row for a file with no lines so it can be reported. Only rejects need their path.
    lines = _read_csv_files(files).select(
        when(col("status") != "loaded", col("path")).alias("path"),
        *_FILE_COLUMNS,
        "places",
        explode_outer("lines").alias("line"),
    )
    split_lines = with_column_once(lines, "cells", _split_csv_cells(lines.line))
    is_bar = isnotnull("line").alias("is_bar")
    parsed = materialize(
        split_lines.select(
            "path", *_FILE_COLUMNS, is_bar, *_parse_bar(split_lines.cells)
        )
    )
    return ReadResult(
        parsed.filter("is_bar").drop("path", "status", "is_bar"),
        [get_rejected_histories(parsed)],
    )


def _read_histories(files: DataFrame) -> DataFrame:
    bars = transform(
        transform("lines", _split_csv_cells), lambda cells: struct(*_parse_bar(cells))
    )
    return materialize(
        _read_csv_files(files).select("path", *_FILE_COLUMNS, bars.alias("bars"))
    )


def _read_csv_files(files: DataFrame) -> DataFrame:
    """Return each file's `status`, bar column indexes (`places`) and, if loaded, data `lines`."""
    files = with_column_once(_with_file_content(files), "text", decode_utf8("content"))
    files = with_column_once(files, "records", _split_csv_records(files.text))
    header_cells = _split_csv_cells(get("records", 0))
    headers = transform(header_cells, lambda cell: lower(trim(_unquote(cell))))
    files = with_column_once(files, "headers", headers)
    column_indexes = (
        array_position("headers", name.lower()) - 1 for name in BAR_HEADERS.values()
    )

    is_loaded = array_min(F.slice("places", 1, _REQUIRED_HEADER_COUNT)) >= 0
    status = when(is_loaded, "loaded").when(col("size_bytes") == 0, "empty")
    return with_column_once(
        files, "places", array(*column_indexes).cast("array<int>")
    ).select(
        "path",
        "fetch_id",
        col("subject").alias("ticker"),
        "fetched_at",
        status.otherwise("missing_column").alias("status"),
        "places",
        when(is_loaded, F.slice("records", 2, size("records"))).alias("lines"),
    )


def _parse_bar(cells: Column) -> list[Column]:
    """Parse a line's cells into bar columns, using the file's column indexes in `places`."""
    bar_time, *numeric_cells = (
        _unquote(get(cells, col("places")[i])) for i in range(len(BAR_HEADERS))
    )
    values = [
        coalesce(bar_time, lit("")),
        *(cell.try_cast("double") for cell in numeric_cells),
    ]
    return [value.alias(name) for value, name in zip(values, BAR_HEADERS, strict=True)]


def explode_bars(histories: DataFrame) -> DataFrame:
    """Explode the rows of `read_price_histories` into `price_bars` rows with their `path`."""
    return histories.select("path", "fetch_id", "ticker", "fetched_at", inline("bars"))


def get_rejected_histories(histories: DataFrame) -> DataFrame:
    return histories.filter("status != 'loaded'").selectExpr(
        "fetch_id", "ticker", "fetched_at", "status AS reject_reason", "path AS raw"
    )


def _split_csv_records(text: Column) -> Column:
    """Split CSV text into records. Without quotes or BOMs, each non-empty line is a record."""
    lines = array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")
    needs_regex = text.contains('"') | text.contains("\ufeff")
    return when(needs_regex, regexp_extract_all(text, lit(_CSV_RECORD), 0)).otherwise(
        lines
    )


def _split_csv_cells(record: Column) -> Column:
    """Split a CSV record into cells, preserving their quotes."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_CELL})"), 1)
    return when(record.contains('"'), cells).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.like('"%"'), unquoted).otherwise(cell)


def _decode_feed(data: bytes) -> str:
    """Decode a feed. The declared encoding is often wrong, so it is used only if UTF-8 fails."""
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return data.decode("utf-16", "ignore")
    with suppress(UnicodeError):
        return data.decode()
    if encoding_match := _DECLARED_ENCODING.match(data):
        with suppress(LookupError, UnicodeError):
            return data.decode(encoding_match[1].decode(), "ignore")
    return data.decode(errors="ignore")


class _Format(NamedTuple):
    """A file format: the regex for the file name's subject (group 1) and suffix, and its parser."""

    ending: str
    parse: Callable[[DataFrame], ReadResult]


FORMATS = {
    "quote_payloads": _Format(r"(.*)\.json", _read_payloads),
    "price_bars": _Format(r"(.*)\.csv", _read_bars),
    "feed_documents": _Format(
        r"(-?\d{1,18}(?:_.*)?)\.(?:xml|rss|atom|rdf)", _read_feed_documents
    ),
}
