"""Warehouse ingestion: read source records, merge valid rows and quarantine rejects."""

from tickerloom.ingest.builtin import (
    filings_source,
    news_source,
    rss_source,
    stock_source,
)
from tickerloom.ingest.load import Summary
from tickerloom.ingest.registry import Registry
from tickerloom.ingest.runner import (
    apply_daily_runs,
    ingest,
    ledger,
    run_source,
    summaries,
)
from tickerloom.ingest.source import Source

__all__ = [
    "Registry",
    "Source",
    "Summary",
    "apply_daily_runs",
    "filings_source",
    "ingest",
    "ledger",
    "news_source",
    "rss_source",
    "run_source",
    "stock_source",
    "summaries",
]
