"""Build news articles from feed entries: limit, filter, match tickers, deduplicate and project."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from tickerloom.functions.dates import format_iso_timestamp, run_day
from tickerloom.functions.symbols import article_tags, extract_uppercase_words
from tickerloom.functions.text import first_non_empty, strip
from tickerloom.operators.feeds import GENERIC_FEED, TICKER_FEED
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.watchlist import join_watchlist

ENTRIES_PER_FEED = 50

ENTRY_KEY = ("fetch_id", "entry_pos")
ARRIVAL_ORDER = ("fetched_at", *ENTRY_KEY)
# Within a ticker, ticker-specific feeds take precedence over generic feeds.
FEED_ORDER = ("feed_kind", "feed_id", *ARRIVAL_ORDER)
# Across tickers, an article is attributed to the earliest run, then the first listed ticker.
MERGE_ORDER = ("run_day", "ticker_ord")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop duplicate entries caused by redelivery."""
    return entries.dropDuplicates(list(ENTRY_KEY))


def entry_url() -> Column:
    """Return the unmodified link, falling back to the guid, or null if both are missing."""
    return first_non_empty("link", "guid")


def entry_title() -> Column:
    """Return the stripped title, or null if it is blank."""
    return first_non_empty(strip("title"))


def entry_text() -> Column:
    """Return the summary or description, or null if the text must come from the article page."""
    return first_non_empty("summary", "description")


def entry_published() -> Column:
    """Return the stripped, unparsed publication date, falling back to the fetch timestamp."""
    return coalesce(
        strip(first_non_empty("published")), format_iso_timestamp("fetched_at")
    )


def entry_outlet() -> Column:
    """Return the entry's source title, falling back to the feed name."""
    return coalesce(first_non_empty("source_title"), col("feed_name"))


def candidate_tickers() -> Column:
    """Return the requested symbol for ticker feeds, or uppercase title words for generic feeds."""
    feed_kind = col("feed_kind")
    return when(feed_kind == TICKER_FEED, array("feed_ticker")).when(
        feed_kind == GENERIC_FEED, extract_uppercase_words("title")
    )


def with_url(entries: DataFrame) -> DataFrame:
    """Add a `url` column and drop entries where it is null."""
    return entries.withColumn("url", entry_url()).filter("url IS NOT NULL")


def with_clean_title(entries: DataFrame) -> DataFrame:
    """Strip `title` and drop entries where it is null or blank."""
    return entries.withColumn("title", entry_title()).filter("title IS NOT NULL")


def limit_entries_per_fetch(
    entries: DataFrame, entries_per_feed: int = ENTRIES_PER_FEED
) -> DataFrame:
    """Keep the first entries of each fetch. Entries dropped later still count toward the limit."""
    return entries.filter(col("entry_pos") < entries_per_feed)


def join_entries_to_tickers(
    entries: DataFrame,
    feeds: DataFrame,
    symbols: DataFrame,
    entries_per_feed: int = ENTRIES_PER_FEED,
) -> DataFrame:
    """Return valid entries from registered feeds, one row per matching watchlist `ticker`.

    Ticker and generic feeds share a single scan and a single equi-join with `symbols`.
    """
    valid_entries = with_clean_title(
        with_url(limit_entries_per_fetch(entries, entries_per_feed))
    )
    registered_entries = valid_entries.join(
        feeds.select("feed_id", "feed_kind", "feed_name"), "feed_id"
    )
    candidates = registered_entries.select(
        "*", run_day(), explode(candidate_tickers()).alias("ticker")
    )
    return join_watchlist(candidates, symbols)


def find_ticker_matches(
    entries: DataFrame,
    feeds: DataFrame,
    symbols: DataFrame,
    entries_per_feed: int = ENTRIES_PER_FEED,
) -> DataFrame:
    """Match entries to tickers, keeping the first entry per run day, ticker and URL."""
    matches = join_entries_to_tickers(entries, feeds, symbols, entries_per_feed)
    return first_per_key(matches, ["run_day", "ticker", "url"], FEED_ORDER)


def to_articles(matches: DataFrame) -> DataFrame:
    """Project matches to the news table columns. `content` is the feed-provided text, if any."""
    return matches.select(
        "url",
        "title",
        entry_published().alias("published_at"),
        entry_outlet().alias("source_name"),
        entry_text().alias("content"),
        article_tags("ticker", "title").alias("tickers_mentioned"),
        "fetched_at",
        "ticker",
        "listings",
        *MERGE_ORDER,
    )
