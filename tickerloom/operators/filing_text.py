"""Extract plain text and header fields from a filing's bytes."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract,
    substring,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions.markup import has_visible_chars_outside, with_plain_text
from tickerloom.functions.text import (
    WHITESPACE_CLASS,
    decode_utf8,
    first_non_empty,
    strip,
    normalize_newlines,
)

# The maximum stored text length, and the marker appended to truncated text.
MAX_CHARACTERS = 10_000_000
TRUNCATION_MARKER = "\n...[TRUNCATED TO FIT DB LIMIT]..."

# Citations link to the company's filing list, which is the same for every form type.
CITATION_URL = (
    "https://www.sec.gov/cgi-bin/browse-edgar"
    "?action=getcompany&CIK=%s&type=10-K&dateb=&owner=include&count=40"
)

# Text with only digits, whitespace and these symbols is a numeric table, not a report.
_NOISE_CLASS = rf"\p{{Nd}}{WHITESPACE_CLASS}.,\-$%()"


@dataclass(frozen=True)
class HeaderLabels:
    """Header field labels, matched case-insensitively."""

    company_name: str = "COMPANY-CONFORMED-NAME"
    filed_date: str = "FILED-AS-OF-DATE"
    period_of_report: str = "PERIOD-OF-REPORT"


SGML_LABELS = HeaderLabels()


def with_raw_text(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with UTF-8 `raw_text`, dropping invalid bytes and normalizing newlines."""
    decoded = with_column_once(
        files, "raw_text", normalize_newlines(decode_utf8("file_bytes"))
    )
    return decoded.drop("file_bytes")


def is_noise(text: Column) -> Column:
    """Return true if the plain text is empty or entirely numeric. Numbers in prose are not noise."""
    return ~text.rlike(f"[^{_NOISE_CLASS}]")


def with_noise_flag(documents: DataFrame) -> DataFrame:
    """Replace `raw_text` with `is_noise`, extracting text only if a cheap check is inconclusive."""
    return _with_text_and_noise_flag(documents, lit(False)).drop("raw_text", "text")


def is_too_long(text: Column | str, max_characters: int = MAX_CHARACTERS) -> Column:
    """Return true if the text has too many code points. A byte-length check usually short-circuits."""
    return (octet_length(text) > max_characters) & (length(text) > max_characters)


def truncate(text: Column, max_characters: int = MAX_CHARACTERS) -> Column:
    """Truncate text that exceeds `max_characters` and append the truncation marker."""
    truncated = concat(substring(text, 1, max_characters), lit(TRUNCATION_MARKER))
    return when(is_too_long(text, max_characters), truncated).otherwise(text)


def header_fields(
    fallback_name: Column, labels: HeaderLabels = SGML_LABELS
) -> dict[str, Column]:
    """Extract each header column from its first match in `raw_text`. A missing date is ''."""
    name = strip(_extract_header_value(labels.company_name, r"[^\n<]+"))
    return {
        "company_name": coalesce(first_non_empty(name), fallback_name),
        "filed_date": _extract_header_value(labels.filed_date, r"\p{Nd}{8}"),
        "period_of_report": _extract_header_value(
            labels.period_of_report, r"\p{Nd}{8}"
        ),
    }


def citation_url(ticker: Column | str) -> Column:
    """Build the citation URL for a ticker's filings."""
    return format_string(CITATION_URL, ticker)


def to_filings(
    documents: DataFrame,
    max_characters: int = MAX_CHARACTERS,
    labels: HeaderLabels = SGML_LABELS,
) -> DataFrame:
    """Replace the selected files' `raw_text` with `is_noise` and the filings table's text columns.

    Only `is_new` rows are fully parsed. The others will not be stored, so their text is left empty.
    Rows with truncated text get a `warning`.
    """
    is_new, text = col("is_new"), col("text")
    parsed = _with_text_and_noise_flag(documents, is_new)
    for name in ("raw_text", "text"):
        parsed = parsed.withColumn(name, when(is_new, parsed[name]).otherwise(""))
    warning = format_string(
        f"Filing %s has %s characters and was truncated to {max_characters}",
        "accession_number",
        length(text),
    )
    return parsed.withColumns(
        {
            **header_fields(col("ticker"), labels),
            "content": truncate(text, max_characters),
            "url": citation_url("ticker"),
            "warning": when(is_too_long(text, max_characters), warning),
        }
    ).drop("raw_text", "text")


def _with_text_and_noise_flag(documents: DataFrame, needs_text: Column) -> DataFrame:
    raw = col("raw_text")
    to_parse = when(needs_text | ~has_visible_chars_outside(raw, _NOISE_CLASS), raw)
    parsed = with_plain_text(documents, "text", to_parse)
    return parsed.withColumn("is_noise", coalesce(is_noise(col("text")), lit(False)))


def _extract_header_value(label: str, value_pattern: str) -> Column:
    pattern = f"(?i){re.escape(label)}[:>{WHITESPACE_CLASS}]+({value_pattern})"
    return regexp_extract("raw_text", pattern, 1)
