"""Schema definitions for the landing tables and the warehouse tables that ingestion maintains."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A target table's schema and how a merge handles existing keys.

    Attributes:
        name: The table's directory in the warehouse.
        ddl: The schema as a DDL string. Columns marked NOT NULL are required.
        keys: The primary key columns. If empty, the table is append-only.
        mode: "replace" upserts. Any other mode skips incoming rows whose key already exists.
        defaults: SQL expressions that fill missing or null values, keyed by column name.
        cluster_by: A column that readers filter on. Compaction of small writes sorts by this
            column so that scans can skip whole files.
        traced: Whether each row stores its source `fetch_id` in a lineage column hidden from
            readers. This allows the row to be looked up when late data arrives for that fetch.
    """

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    mode: str = "skip"
    defaults: Mapping[str, str] = field(default_factory=dict)
    cluster_by: str | None = None
    traced: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def replaces(self) -> bool:
        return bool(self.keys) and self.mode == "replace"

    @property
    def hidden(self) -> tuple[str, ...]:
        return ("fetch_id",) if self.traced else ()

    @cached_property
    def as_stored(self) -> "TableSpec":
        """The physical table spec, with the `hidden` columns included as regular columns."""
        ddl = ", ".join([self.ddl, *(f"{name} bigint" for name in self.hidden)])
        return replace(self, ddl=ddl, traced=False)


_UTC_NOW = "convert_timezone('UTC', localtimestamp())"

STOCKS = TableSpec(
    "stocks",
    """
    ticker string NOT NULL, company_name string NOT NULL,
    sector string, industry string, business_summary string,
    current_price double, fifty_two_week_high double, fifty_two_week_low double,
    market_cap double, trailing_pe double, forward_pe double,
    revenue_growth double, earnings_growth double, profit_margins double,
    return_on_equity double, debt_to_equity double, free_cashflow double, total_revenue double,
    beta double, dividend_yield double,
    recommendation string, target_mean_price double, analyst_count bigint,
    price_history array<struct<
        date: string, open: double, high: double, low: double, close: double, volume: bigint
    >> NOT NULL,
    fetched_at timestamp_ntz NOT NULL, source string NOT NULL
    """,
    keys=("ticker",),
    mode="replace",
    defaults={
        "price_history": "array()",
        "fetched_at": _UTC_NOW,
        "source": "'yfinance'",
    },
    traced=True,
)

NEWS = TableSpec(
    "news",
    """
    url string NOT NULL, title string NOT NULL, published_at string NOT NULL,
    source_name string NOT NULL, content string, tickers_mentioned array<string> NOT NULL,
    fetched_at timestamp_ntz NOT NULL
    """,
    keys=("url",),
    defaults={"tickers_mentioned": "array()", "fetched_at": _UTC_NOW},
)

FILINGS = TableSpec(
    "filings",
    """
    accession_number string NOT NULL, ticker string NOT NULL, company_name string NOT NULL,
    filing_type string NOT NULL, filed_date string NOT NULL, period_of_report string NOT NULL,
    content string NOT NULL, url string NOT NULL, fetched_at timestamp_ntz NOT NULL
    """,
    keys=("accession_number",),
    defaults={"fetched_at": _UTC_NOW},
)

ARTICLE_PAGES = TableSpec(
    "article_pages",
    """
    request_id bigint NOT NULL, url string NOT NULL, fetched_at timestamp_ntz NOT NULL,
    http_status int, html string, encoding string
    """,
    keys=("request_id",),
)

_BAR_KEY = ("ticker", "trade_date")
_BAR_COLUMNS = """
    ticker string NOT NULL, trade_date date NOT NULL,
    open double, high double, low double, close double, volume bigint
"""

DAILY_BARS = TableSpec(
    "daily_bars", f"{_BAR_COLUMNS}, fetch_id bigint", _BAR_KEY, "replace"
)
PRICE_ARCHIVE = TableSpec("price_archive", _BAR_COLUMNS, _BAR_KEY, "replace")

# Annual, quarterly and current reports, in ingestion order.
FORMS = ("10-K", "10-Q", "8-K")

_FILES = """
    file_id bigint, file_path string, fetched_at timestamp_ntz, listing_seq bigint,
    size_bytes bigint, file_bytes binary
"""

# Tables a landing directory may contain. Timestamps are UTC, and each `fetched_at` date is one run.
LANDING_SCHEMAS = {
    "watchlist": "ticker_ord bigint, ticker_raw string",
    "feeds": "feed_id bigint, feed_kind int, feed_name string, url_template string",
    "quote_payloads": "fetch_id bigint, ticker string, fetched_at timestamp_ntz, payload string",
    "price_bars": """
        fetch_id bigint, ticker string, fetched_at timestamp_ntz, bar_time string,
        open_price double, high_price double, low_price double, close_price double,
        volume double, dividends double, stock_splits double
    """,
    "feed_documents": """
        fetch_id bigint, feed_id bigint, feed_ticker string, fetched_at timestamp_ntz,
        rss_text string
    """,
    "feed_entries": """
        fetch_id bigint, entry_pos int, feed_id bigint, feed_ticker string,
        fetched_at timestamp_ntz, link string, guid string, title string, summary string,
        description string, published string, source_title string
    """,
    "article_pages": """
        request_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string
    """,
    "filing_files": _FILES,
    "xbrl_files": _FILES,
    "stored_stocks": STOCKS.ddl,
    "stored_news": NEWS.ddl,
    "stored_filings": FILINGS.ddl,
}
