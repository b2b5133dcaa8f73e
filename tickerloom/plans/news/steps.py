"""Stages of the feed-to-article pipeline, each exposed as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tickerloom.execution import materialize
from tickerloom.functions.symbols import extract_candidate_symbols
from tickerloom.functions.text import extract_ascii_words
from tickerloom.ingest import news_source
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import articles, feeds, pages
from tickerloom.operators.articles import ENTRY_KEY
from tickerloom.operators.lenient_feeds import parse_feed_entries
from tickerloom.operators.picks import first_per_key


def feed_request_plan(spark: SparkSession, data: LakeLike) -> DataFrame:
    """List the feed URLs to fetch for each watchlist ticker.

    This is the crawler's input. Generic feeds are fetched once for all tickers and are not listed.
    """
    lake = Lake.open(spark, data)
    return feeds.build_feed_requests(lake.symbols(), lake.read("feeds"))


def rss_entries_parse(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Parse raw RSS into one row per item, keeping recoverable data from malformed responses.

    `entry_pos` is the item's zero-based position in the response. Missing fields are null. All
    other fields are left untrimmed, including any HTML.
    """
    return feeds.parse_rss_entries(Lake.open(spark, data).read("feed_documents")).drop(
        "description"
    )


def any_format_feed_parse(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Parse RSS, RDF and Atom leniently, with plain-text titles and sanitised HTML summaries."""
    return parse_feed_entries(Lake.open(spark, data).read("feed_documents")).drop(
        "description"
    )


def feed_entry_cap(
    spark: SparkSession,
    data: LakeLike,
    entries_per_feed: int = articles.ENTRIES_PER_FEED,
) -> DataFrame:
    """Keep the first `entries_per_feed` entries of each response. Ingestion ignores the rest."""
    return articles.limit_entries_per_fetch(
        _read_distinct_entries(spark, data), entries_per_feed
    )


def entry_url_resolve(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Resolve each entry's URL from its link, falling back to its GUID. Drop entries with neither."""
    return articles.with_url(_read_distinct_entries(spark, data)).select(
        *ENTRY_KEY, "url"
    )


def entry_title_clean(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Trim each entry's title, dropping entries whose title is blank."""
    return articles.with_clean_title(_read_distinct_entries(spark, data)).select(
        *ENTRY_KEY, "title"
    )


def entry_published_default(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return each entry's publication date string, defaulting to its fetch time."""
    published_at = articles.entry_published().alias("published_at")
    return _read_distinct_entries(spark, data).select(*ENTRY_KEY, published_at)


def entry_source_resolve(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Resolve the outlet for each entry of a registered feed, defaulting to the feed name."""
    lake = Lake.open(spark, data)
    registered_entries = _read_distinct_entries(spark, lake).join(
        lake.read("feeds"), "feed_id"
    )
    return registered_entries.select(
        *ENTRY_KEY, articles.entry_outlet().alias("source_name")
    )


def title_tokens(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Tokenise each headline into sequences of ASCII letters, one row per token."""
    tokens = posexplode(extract_ascii_words("title")).alias("token_pos", "token")
    return _read_distinct_entries(spark, data).select(*ENTRY_KEY, tokens)


def headline_symbols(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract the tokens and candidate ticker symbols from each headline.

    Symbols are not checked against the watchlist, so the result includes other companies as well
    as false positives such as the Q in 'Q1'.
    """
    return _read_distinct_entries(spark, data).select(
        *ENTRY_KEY,
        extract_ascii_words("title").alias("tokens"),
        extract_candidate_symbols("title").alias("symbols")
    )


def feeds_priority_union(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Join tickers to per-ticker and generic feed entries, including their deduplication priority."""
    lake = Lake.open(spark, data)
    entries = lake.read("feed_entries")
    pairs = articles.join_entries_to_tickers(
        entries, lake.read("feeds"), lake.symbols()
    )
    return pairs.select("ticker", "url", *articles.FEED_ORDER).distinct()


def ticker_feed_join(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Join each ticker to the entries of the feeds requested for it, including the request URL."""
    lake = Lake.open(spark, data)
    requests = feed_request_plan(spark, lake)
    pairs = feeds_priority_union(spark, lake).join(requests, ["ticker", "feed_id"])
    return pairs.select("ticker", "feed_url", *ENTRY_KEY, "url")


def ticker_mention_join(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Join each generic feed entry to every ticker that appears as a whole word in its title."""
    pairs = feeds_priority_union(spark, data)
    return pairs.filter(col("feed_kind") == feeds.GENERIC_FEED).select(
        "ticker", *ENTRY_KEY, "url"
    )


def news_ticker_matches(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Find the distinct articles that match each watchlist ticker in each run.

    A ticker matches all entries of the feeds requested for it, plus the generic feed entries that
    mention it. These matches are the input to the news table merge.
    """
    lake = Lake.open(spark, data)
    matches = articles.find_ticker_matches(
        lake.read("feed_entries"), lake.read("feeds"), lake.symbols()
    )
    return matches.select(
        "run_day",
        "ticker",
        "url",
        "ticker_ord",
        "feed_id",
        *ENTRY_KEY,
        "title",
        "fetched_at"
    )


def news_url_dedup(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Deduplicate matches by ticker and URL, keeping the entry from the earliest run."""
    return first_per_key(
        news_ticker_matches(spark, data), ["ticker", "url"], ["run_day"]
    )


def ticker_extract(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Tag each match with its own ticker, followed by the other candidate symbols in its title."""
    incoming = news_source().offers(Lake.open(spark, data))
    return incoming.select("run_day", "ticker", "url", "tickers_mentioned")


def article_pages_scan(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return the first successfully fetched page for each URL."""
    return pages.get_first_successful_requests(
        Lake.open(spark, data).read("article_pages")
    )


def article_paragraph_text(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Extract the paragraph text of every fetched article page.

    Uses each URL's first successful request. All paragraphs are extracted, including footers, one
    per line. `content` is null for a page with no paragraphs.
    """
    return pages.extract_page_texts(Lake.open(spark, data).read("article_pages"))


def content_backfill_join(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return each matched article's feed content, backfilling missing values from its page text."""
    lake = Lake.open(spark, data)
    first_matches = first_per_key(
        news_source().offers(lake), ["url"], articles.MERGE_ORDER
    )
    feed_content = materialize(first_matches.select("url", "content"))
    return pages.backfill_content(feed_content, lake.read("article_pages"))


def _read_distinct_entries(spark: SparkSession, data: LakeLike) -> DataFrame:
    return articles.deduplicate_entries(Lake.open(spark, data).read("feed_entries"))
