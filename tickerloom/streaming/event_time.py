"""Event-time windows over `fetched_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, window

_EPOCH = "timestamp_ntz'1970-01-01'"
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def with_window(
    df: DataFrame, length: str, step: str, max_delay: str | None
) -> DataFrame:
    """Return each row once per event-time `window` that contains its `fetched_at`.

    Setting `max_delay` (e.g. '4 days') adds a watermark: later rows may be dropped, and state for
    older windows is evicted. Watermarks need a timezone-aware timestamp, so one is built from UTC.
    """
    event_time = expr(
        f"timestamp_micros((fetched_at - {_EPOCH}) div {_ONE_MICROSECOND})"
    )
    events = df.withColumn("_instant", event_time)
    if max_delay:
        events = events.withWatermark("_instant", max_delay)
    return events.select(*df.columns, window("_instant", length, step))


def window_bound(bound: str) -> Column:
    """Return the 'start' or 'end' of `window` as a `timestamp_ntz` in UTC."""
    return expr(f"{_EPOCH} + unix_micros(window.{bound}) * {_ONE_MICROSECOND}")
