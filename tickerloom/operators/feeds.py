"""Build requests from the feed registry and parse raw RSS responses into entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    struct,
    when,
)

from tickerloom.execution import with_column_once
from tickerloom.functions import xml
from tickerloom.operators.fetches import deduplicate_fetches

TICKER_FEED = 0
GENERIC_FEED = 1

DOCUMENT_COLUMNS = ("feed_id", "feed_ticker", "fetched_at")

# Maps each entry column to its source RSS element.
_ELEMENTS = {
    "link": "link",
    "guid": "guid",
    "title": "title",
    "summary": "description",
    "published": "pubDate",
    "source_title": "source",
}


def build_feed_requests(symbols: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build the URL of every ticker-specific feed for every symbol.

    The registry is a config table that does not grow with the data, so it is passed to the tasks
    as a single array through a scalar subquery.
    """
    registry = feeds.filter(col("feed_kind") == TICKER_FEED).agg(
        collect_list(struct("feed_id", "feed_name", "url_template"))
    )
    requests = symbols.select("ticker", "ticker_ord", registry.scalar().alias("feeds"))
    return requests.selectExpr("ticker", "ticker_ord", "inline(feeds)").selectExpr(
        "ticker",
        "feed_id",
        "ticker_ord",
        "feed_name",
        "replace(url_template, '{ticker}', ticker) AS feed_url",
    )


def parse_rss_entries(documents: DataFrame) -> DataFrame:
    """Parse each distinct document into one `feed_entries` row per complete item.

    A malformed or truncated document still yields its complete items. An item's description maps
    to `summary`, so the `description` column is null.
    """
    items = deduplicate_fetches(documents).select(
        "fetch_id",
        posexplode(xml.complete_elements("rss_text", "item")).alias(
            "entry_pos", "item"
        ),
        *DOCUMENT_COLUMNS,
    )
    with_children = with_column_once(items, "children", xml.children("item"))
    texts = xml.child_texts(col("children"), list(_ELEMENTS.values()))
    return with_column_once(with_children, "texts", texts).selectExpr(
        "fetch_id",
        "entry_pos",
        *DOCUMENT_COLUMNS,
        *(f"texts[{n}] AS {column}" for n, column in enumerate(_ELEMENTS)),
        "string(NULL) AS description",
    )


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return responses that are not feeds ('unreadable') or are truncated ('cut_off')."""
    text = coalesce("rss_text", lit(""))
    reason = when(
        ~text.rlike(r"(?i)<(?:rss|channel|feed|item)[\s>]"), "unreadable"
    ).when(~text.rlike(r"(?i)</(?:rss|feed|rdf:RDF)\s*>"), "cut_off")
    return documents.select(
        "fetch_id",
        col("feed_ticker").alias("ticker"),
        "fetched_at",
        reason.alias("reject_reason"),
        col("rss_text").alias("raw"),
    ).filter("reject_reason IS NOT NULL")
