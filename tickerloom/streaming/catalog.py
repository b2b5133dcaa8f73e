"""Registry of streaming jobs that read from a landing directory."""

from typing import Any

from pyspark.sql import DataFrame

from tickerloom.lake import Lake
from tickerloom.sources.landing import landed_stream
from tickerloom.streaming.alerts import update_price_alerts
from tickerloom.streaming.coverage import count_mention_windows, track_news_bursts
from tickerloom.streaming.downloads import stream_downloads
from tickerloom.streaming.page_pairs import join_entries_with_pages
from tickerloom.streaming.tables import (
    stream_all_tables,
    stream_filings,
    stream_news,
    stream_stocks,
)

# Maps each job name to its function and the Parquet sources it reads as streams.
STREAMS = {
    "stocks": (stream_stocks, "quote_payloads"),
    "news": (stream_news, "feed_entries"),
    "filings": (stream_filings, "filing_files"),
    "all_tables": (stream_all_tables, "quote_payloads", "feed_entries", "filing_files"),
    "downloads": (stream_downloads,),
    "mention_windows": (count_mention_windows, "feed_entries"),
    "news_bursts": (track_news_bursts, "stored_news"),
    "entry_pages": (join_entries_with_pages, "feed_entries", "article_pages"),
    "price_alerts": (update_price_alerts, "quote_payloads"),
}


def run_stream(
    lake: Lake, name: str, files_per_batch: int | None = None, **job_options: Any
) -> DataFrame:
    """Run the named job on the files that have landed since its last run."""
    job, *sources = STREAMS[name]
    streams = (
        landed_stream(
            lake.spark, f"{lake.landing}/{source}.parquet", source, files_per_batch
        )
        for source in sources
    )
    return job(lake, *streams, **job_options)
