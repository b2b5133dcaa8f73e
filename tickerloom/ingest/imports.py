"""Import folders of data downloaded or exported by external tools."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickerloom.execution import run_in_parallel, materialize_with_metrics
from tickerloom.ingest.builtin import filings_source
from tickerloom.ingest.rejects import quarantine_rejects
from tickerloom.ingest.runner import run_source
from tickerloom.lake import Lake
from tickerloom.operators import bars
from tickerloom.operators.filing_text import (
    MAX_CHARACTERS,
    TRUNCATION_MARKER,
    is_too_long,
)
from tickerloom.operators.merge import with_new_flag
from tickerloom.schemas import ARTICLE_PAGES, DAILY_BARS, FILINGS
from tickerloom.sources.downloads import (
    explode_bars,
    read_price_histories,
    get_rejected_histories,
)
from tickerloom.sources.filing_tree import FilingScope, read_filing_tree
from tickerloom.sources.raw_pages import decode_pages, list_pages
from tickerloom.store.files import Folder
from tickerloom.store.key_index import not_stored

logger = logging.getLogger(__name__)


def import_filing_tree(
    lake: Lake,
    root: str,
    run_time: datetime | None = None,
    max_characters: int = MAX_CHARACTERS,
) -> DataFrame:
    """Import all filings for watchlist tickers from a downloaded folder tree, regardless of age.

    Logs a warning for each truncated filing, and if a non-empty tree yields no filings.
    Returns the filings table, with a `truncated` flag on filings truncated during ingestion.
    """
    files = read_filing_tree(
        lake.spark, root, run_time or lake.run_time, FilingScope(lake.symbols())
    )
    source = filings_source(filings_per_form=None, max_characters=max_characters)
    summary = run_source(lake.using(filing_files=files), source)
    if not summary.offered and not Folder(lake.spark, root).is_empty():
        logger.warning("%s yields no filing of a watched ticker", root)
    filings = with_new_flag(lake.filings(), lake.read("stored_filings"), FILINGS)
    is_truncated = is_too_long("content", max_characters) & col("content").endswith(
        TRUNCATION_MARKER
    )
    return filings.withColumn("truncated", col("is_new") & is_truncated).drop("is_new")


def import_price_histories(lake: Lake, folder: str) -> DataFrame:
    """Overwrite the daily bars table from a folder of CSV files and return a per-file report.

    Misnamed, empty or incomplete files and invalid bars are quarantined in `daily_bars_rejects`.

    Returns:
        One row per correctly named file, with its `status`, its `usable_bars` and
        `rejected_bars` counts, and the values of its latest valid bar.
    """
    histories, misnamed_files = read_price_histories(lake.spark, folder)
    raw_bars = explode_bars(histories)
    rejects = (
        *misnamed_files,
        get_rejected_histories(histories),
        bars.rejected_bars(raw_bars),
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.table(DAILY_BARS).overwrite(bars.daily_bars(raw_bars)),
        lambda: quarantine_rejects(lake, DAILY_BARS, *rejects),
    )
    last_bar = F.max(
        struct("bar_time", "trade_date", *bars.PRICE_COLUMNS, "volume")
    ).alias("last")
    file_stats = (
        bars.usable_bars(raw_bars, "path")
        .groupBy("path")
        .agg(count("*").alias("n"), last_bar)
    )
    return histories.join(file_stats, "path", "left").selectExpr(
        "* EXCEPT (bars, n, last)",
        "coalesce(n, 0) AS usable_bars",
        "coalesce(array_size(bars.bar_time), 0) - coalesce(n, 0) AS rejected_bars",
        "last.trade_date AS last_date",
        *(f"last.{name}" for name in (*bars.PRICE_COLUMNS, "volume")),
    )


def import_pages(lake: Lake, folder: str) -> DataFrame:
    """Decode a folder of raw article pages into the table that supplies text for news ingestion.

    Only files for requests not yet in the table are read. Pages with an unknown charset or
    undecodable bytes are decoded on a best-effort basis and stored. They are also recorded in
    `article_pages_rejects`, along with unrecognized files and log lines. Returns the pages table.
    """
    table = lake.table(ARTICLE_PAGES)
    listing = list_pages(lake.spark, folder)
    pages, metrics = materialize_with_metrics(
        decode_pages(not_stored(listing.index, table)), new="1"
    )
    decode_errors = pages.dropna(subset="flaw").selectExpr(
        "request_id AS fetch_id", "fetched_at", "flaw AS reject_reason", "path AS raw"
    )
    quarantine_rejects(lake, ARTICLE_PAGES, decode_errors, *listing.misnamed)
    if metrics["new"]:
        table.add(pages)
    return table.read()
