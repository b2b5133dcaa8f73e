"""Date and timestamp parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    format_string,
    get,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rpad,
    split,
    substring,
    when,
)

_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_RFC822_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_ISO = rf"\A({_YEAR}-\d\d-\d\dT{_TIME_OF_DAY}(?:\.\d{{1,6}})?)(?:Z|{_ISO_OFFSET})?\z"
_RFC822 = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}), \d\d? (?:{'|'.join(_MONTHS)}) {_YEAR} {_TIME_OF_DAY}"
    rf" (?:GMT|{_RFC822_OFFSET})\z"
)


def run_day() -> Column:
    """Return the run date of a landed row, derived from `fetched_at`."""
    return col("fetched_at").cast("date").alias("run_day")


def parse_date_prefix(name: str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is invalid.

    The rest is ignored, so an exchange-local midnight is never shifted to another day.
    """
    text = col(name)
    return when(
        text.rlike(rf"\A{_YEAR}-\d\d-\d\d"), substring(text, 1, 10).try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse an exact yyyy-MM-dd string as a date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(name: str) -> Column:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    pattern = rf"\A({_YEAR})(\d\d)(\d\d)\z"
    text = col(name)
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")
    )


def format_iso_timestamp(name: str) -> Column:
    """A timestamp like 2025-06-03T09:05:00, with six fraction digits unless all are zero."""
    text = replace(col(name).cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_feed_timestamp(name: str) -> Column:
    """Parse an ISO 8601 or RFC 822 timestamp to UTC; other formats and invalid values give null."""
    text = col(name)
    parts = split(text, " ")
    month = array_position(lit(_MONTHS), get(parts, 2))
    rfc822_local = format_string(
        "%s-%s-%s %s", get(parts, 3), month, get(parts, 1), get(parts, 4)
    )
    local_time = when(text.rlike(_RFC822), rfc822_local).otherwise(
        nullif(regexp_extract(text, _ISO, 1), lit(""))
    )
    offset_text = regexp_substr(substring(text, -6, 6), lit(r"[+-]\d\d:?\d\d\z"))
    hhmm = coalesce(replace(offset_text, lit(":")).cast("int"), lit(0))
    offset = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return local_time.try_cast("timestamp_ntz") - offset
