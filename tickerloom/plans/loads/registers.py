"""Small auxiliary tables of crawl data, one per merge mode."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.articles import ARRIVAL_ORDER, with_clean_title, with_url
from tickerloom.operators.quotes import extract_fundamentals
from tickerloom.schemas import TableSpec

FIRST_HEADLINES = TableSpec(
    "first_headlines",
    "url string NOT NULL, title string, fetched_at timestamp_ntz",
    keys=("url",),
)
LATEST_PRICES = TableSpec(
    "latest_prices",
    "ticker string NOT NULL, company_name string, current_price double, fetched_at timestamp_ntz",
    keys=("ticker",),
    mode="replace",
)
PAGE_REQUESTS = TableSpec(
    "page_requests", "url string, fetched_at timestamp_ntz, http_status int"
)


def upsert_skip(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Store the first headline per URL, seeded from the news table and ignoring the watchlist."""
    lake = Lake.open(spark, data)
    table = lake.using(stored_first_headlines=lake.news()).table(FIRST_HEADLINES)
    return table.merge(
        with_clean_title(with_url(lake.read("feed_entries"))), ARRIVAL_ORDER
    )


def upsert_replace(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Upsert the latest price per ticker, seeded from the stocks table and ignoring the watchlist."""
    lake = Lake.open(spark, data)
    table = lake.using(stored_latest_prices=lake.stocks()).table(LATEST_PRICES)
    return table.merge(
        extract_fundamentals(lake.read("quote_payloads")), ("fetched_at", "fetch_id")
    )


def append_keyless(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Append every page request to a log table, omitting the response body."""
    lake = Lake.open(spark, data)
    return lake.table(PAGE_REQUESTS).merge(lake.read("article_pages"))
