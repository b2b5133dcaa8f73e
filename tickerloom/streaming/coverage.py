"""Streaming news coverage metrics for each watchlist ticker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    to_date,
    when,
)

from tickerloom.execution import materialize
from tickerloom.functions.symbols import extract_uppercase_words
from tickerloom.lake import Lake
from tickerloom.operators.articles import with_url
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.mentions import mentions
from tickerloom.operators.watchlist import filter_to_watchlist
from tickerloom.schemas import TableSpec
from tickerloom.streaming.batches import Batch, day_range, process_available
from tickerloom.streaming.event_time import window_bound, with_window
from tickerloom.streaming.revisions import compute_changes, read_active_rows

MENTION_WINDOWS = TableSpec(
    "mention_windows",
    """
    ticker string NOT NULL, window_start timestamp_ntz NOT NULL, window_end timestamp_ntz,
    articles bigint
    """,
    keys=("ticker", "window_start"),
    mode="replace",
)

NEWS_BURSTS = TableSpec(
    "news_bursts",
    """
    ticker string NOT NULL, burst_start timestamp_ntz NOT NULL, burst_end timestamp_ntz,
    articles bigint, outlets bigint, last_day date, withdrawn boolean
    """,
    keys=("ticker", "burst_start"),
    mode="replace",
    cluster_by="last_day",
)

_BURST_SLOTS = TableSpec(
    "news_burst_slots",
    """
    ticker string NOT NULL, slot timestamp_ntz NOT NULL, source_name string NOT NULL,
    first_at timestamp_ntz, last_at timestamp_ntz, articles bigint, last_day date
    """,
    keys=("ticker", "slot", "source_name"),
    mode="replace",
    cluster_by="last_day",
)


def count_mention_windows(
    lake: Lake,
    entries: DataFrame,
    length: str = "24 hours",
    step: str = "6 hours",
    max_delay: str | None = None,
) -> DataFrame:
    """Count the distinct articles whose headline mentions each ticker, in sliding windows.

    Rows are deduplicated by ticker, window and URL, so a hot ticker's state is distributed by URL
    and no single task holds all of its articles.
    """
    headline_mentions = with_url(entries).select(
        "url", "fetched_at", explode(extract_uppercase_words("title")).alias("ticker")
    )
    counts = (
        with_window(
            filter_to_watchlist(headline_mentions, lake.symbols()),
            length,
            step,
            max_delay,
        )
        .dropDuplicates(["ticker", "window", "url"])
        .groupBy("ticker", "window")
        .agg(count("*").alias("articles"))
        .withColumns(
            {"window_start": window_bound("start"), "window_end": window_bound("end")}
        )
        .drop("window")
    )

    def upsert_counts(updated_counts: DataFrame, batch: Batch) -> None:
        batch.add_to(lake, MENTION_WINDOWS, updated_counts)

    process_available(lake, MENTION_WINDOWS.name, counts, upsert_counts, "update")
    return lake.table(MENTION_WINDOWS).read()


def track_news_bursts(
    lake: Lake, articles: DataFrame, quiet_hours: int = 12, max_delay: str | None = None
) -> DataFrame:
    """Sessionize each ticker's articles into bursts separated by gaps longer than `quiet_hours`.

    Articles in the same slot (a tumbling window of `quiet_hours`) always share a burst, so the
    stream pre-aggregates by ticker, slot and outlet. Each micro-batch recomputes its tickers'
    bursts, starting from the first one within `quiet_hours` of an updated slot; earlier dates are
    not read. This lets a late article merge two bursts, and avoids shuffling all of a hot ticker's
    articles to one task as a session window would.
    """
    slot_duration = f"{quiet_hours} hours"
    ticker_mentions = mentions(articles).select(
        "ticker", "url", "source_name", "fetched_at"
    )
    slots = (
        with_window(
            filter_to_watchlist(ticker_mentions, lake.symbols()),
            slot_duration,
            slot_duration,
            max_delay,
        )
        .dropDuplicates(["ticker", "window", "url"])
        .groupBy("ticker", "window", "source_name")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("articles"),
        )
        .withColumn("slot", window_bound("start"))
        .drop("window")
    )

    def upsert_bursts(updated_slots: DataFrame, batch: Batch) -> None:
        batch.add_to(
            lake, _BURST_SLOTS, updated_slots.withColumn("last_day", to_date("last_at"))
        )
        affected_tickers = updated_slots.groupBy("ticker").agg(
            expr(f"min(slot) - INTERVAL {slot_duration} AS reach")
        )
        in_lookback = col("last_day") >= day_range(affected_tickers, "reach")[0]
        existing_bursts = lookup_join(
            read_active_rows(lake, NEWS_BURSTS).filter(in_lookback),
            affected_tickers,
            "ticker",
        )
        existing_bursts = materialize(existing_bursts.filter("burst_end >= reach"))

        cutoffs = affected_tickers.union(
            existing_bursts.select("ticker", "burst_start")
        )
        cutoffs = cutoffs.groupBy("ticker").agg(F.min("reach").alias("since"))
        is_recent = col("last_day") >= day_range(cutoffs, "since")[0]
        recent_slots = lookup_join(
            lake.table(_BURST_SLOTS).read().filter(is_recent), cutoffs, "ticker"
        )
        updated_bursts = _sessionize_slots(
            recent_slots.filter("last_at >= since"), quiet_hours
        )
        batch.add_to(
            lake,
            NEWS_BURSTS,
            compute_changes(existing_bursts, updated_bursts, NEWS_BURSTS),
        )

    process_available(lake, NEWS_BURSTS.name, slots, upsert_bursts, "update")
    return read_active_rows(lake, NEWS_BURSTS).drop("last_day")


def _sessionize_slots(slots: DataFrame, quiet_hours: int) -> DataFrame:
    """Merge each ticker's slots into bursts. Window partitions hold only one row per time slot."""
    ticker_window = Window.partitionBy("ticker").orderBy("slot")
    session_expiry = lag("last_at").over(ticker_window) + expr(
        f"INTERVAL {quiet_hours} HOURS"
    )
    session_start = when(col("first_at") <= session_expiry, None).otherwise(
        col("first_at")
    )
    burst_starts = (
        slots.groupBy("ticker", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens_at", session_start)
        .select(
            "ticker", "slot", F.max("opens_at").over(ticker_window).alias("burst_start")
        )
    )
    return (
        lookup_join(slots, burst_starts, ["ticker", "slot"])
        .groupBy("ticker", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("articles").alias("articles"),
            count_distinct("source_name").alias("outlets"),
        )
        .withColumn("last_day", to_date("burst_end"))
    )
