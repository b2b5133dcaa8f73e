"""Streaming join between feed entries that lack text and their article pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.execution import materialize
from tickerloom.functions.dates import run_day
from tickerloom.lake import Lake
from tickerloom.operators.articles import ENTRY_KEY, entry_text, with_url
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.merge import filter_new_rows
from tickerloom.operators.pages import got_page, join_next_page_within_hour
from tickerloom.schemas import TableSpec
from tickerloom.streaming.batches import Batch, day_range, process_available

ENTRY_PAGES = TableSpec(
    "entry_pages",
    """
    fetch_id bigint NOT NULL, entry_pos int NOT NULL, url string, fetched_at timestamp_ntz,
    request_id bigint, page_fetched_at timestamp_ntz, run_day date
    """,
    keys=ENTRY_KEY,
    mode="replace",
    cluster_by="run_day",
)

_PAGE_ARRIVALS = TableSpec(
    "page_arrivals",
    "request_id bigint NOT NULL, url string, fetched_at timestamp_ntz, run_day date",
    keys=("request_id",),
    cluster_by="run_day",
)

_ENTRY_COLUMNS = (*ENTRY_KEY, "url", "fetched_at")


def join_entries_with_pages(
    lake: Lake, entries: DataFrame, requests: DataFrame
) -> DataFrame:
    """Left join each entry without text to the first page fetched within the following hour.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay
    unmatched entries. Both sides are stored in tables instead. Each entry is written immediately
    and updated whenever a better match arrives. Each micro-batch reads only its own date range
    from the tables, plus one day on either side.
    """
    entries_without_text = (
        with_url(entries).filter(entry_text().isNull()).select(*_ENTRY_COLUMNS)
    )
    pages = requests.filter(got_page()).select(
        "request_id", "url", "fetched_at", run_day()
    )

    def read_padded_range(spec: TableSpec, df: DataFrame) -> DataFrame:
        first_day, last_day = (
            lit(day).cast("date") for day in day_range(df, "fetched_at")
        )
        return (
            lake.table(spec)
            .read()
            .filter(col("run_day").between(first_day - 1, last_day + 1))
        )

    def upsert_entry_pages(batch_df: DataFrame, batch: Batch) -> None:
        new_pages = (
            batch_df.filter("request_id IS NOT NULL")
            .select(_PAGE_ARRIVALS.columns)
            .distinct()
        )
        existing_pages = read_padded_range(_PAGE_ARRIVALS, new_pages)
        batch.add_to(
            lake,
            _PAGE_ARRIVALS,
            filter_new_rows(new_pages, existing_pages, _PAGE_ARRIVALS),
        )

        new_entries = batch_df.filter("request_id IS NULL").select(*_ENTRY_COLUMNS)
        entries_to_rematch = (
            lookup_join(
                read_padded_range(ENTRY_PAGES, new_pages),
                _get_fetch_time_ranges(new_pages),
                "url",
            )
            .filter("fetched_at BETWEEN earliest - INTERVAL 1 HOUR AND latest")
            .select(*_ENTRY_COLUMNS)
        )
        affected_entries = materialize(new_entries.union(entries_to_rematch).distinct())
        candidate_pages = lookup_join(
            read_padded_range(_PAGE_ARRIVALS, affected_entries),
            _get_fetch_time_ranges(affected_entries),
            "url",
        ).filter("fetched_at BETWEEN earliest AND latest + INTERVAL 1 HOUR")
        entry_pages = join_next_page_within_hour(affected_entries, candidate_pages)
        batch.add_to(lake, ENTRY_PAGES, entry_pages.select("*", run_day()))

    combined_stream = entries_without_text.unionByName(pages, allowMissingColumns=True)
    process_available(lake, ENTRY_PAGES.name, combined_stream, upsert_entry_pages)
    return lake.table(ENTRY_PAGES).read().drop("fetched_at", "run_day")


def _get_fetch_time_ranges(df: DataFrame) -> DataFrame:
    """Return each URL's `earliest` and `latest` fetch time, to limit what a batch reprocesses."""
    return df.groupBy("url").agg(
        F.min("fetched_at").alias("earliest"), F.max("fetched_at").alias("latest")
    )
