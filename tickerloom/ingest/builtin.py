"""Built-in sources for the stocks, news and filings tables."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tickerloom.execution import materialize
from tickerloom.ingest.page_files import read_pages_for_urls
from tickerloom.ingest.source import Source
from tickerloom.lake import Lake
from tickerloom.operators import (
    articles,
    bars,
    feeds,
    filing_text,
    filings,
    pages,
    quotes,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.merge import with_new_flag
from tickerloom.operators.recovery import with_repaired_text
from tickerloom.schemas import FILINGS, FORMS, NEWS, STOCKS
from tickerloom.store.key_index import lookup_stored_keys


def stock_source() -> Source:
    """Build a source that upserts each ticker's latest valid fundamentals with a year of bars."""

    def read_fetched_bars(lake: Lake) -> DataFrame:
        return bars.filter_by_fetch_range(
            lake.read("price_bars"), lake.read("quote_payloads")
        )

    def get_rejected_bars(lake: Lake) -> DataFrame:
        fetch_ids = lake.read("quote_payloads").select("fetch_id").distinct()
        return lookup_join(
            bars.rejected_bars(read_fetched_bars(lake)),
            fetch_ids,
            "fetch_id",
            "left_semi",
        )

    return Source(
        name="Stock",
        table=STOCKS,
        landed="quote_payloads",
        documents=lambda lake: quotes.parse_watchlist_quotes(
            lake.read("quote_payloads"), lake.symbols()
        ),
        order=("fetched_at", "fetch_id"),
        complete=lambda lake, latest_quotes: bars.with_price_history(
            latest_quotes, read_fetched_bars(lake)
        ),
        rejects=get_rejected_bars,
        follows=("price_bars",),
    )


def news_source(entries_per_feed: int = articles.ENTRIES_PER_FEED) -> Source:
    """Build an insert-only source of articles from parsed feed entries, deduplicated by URL."""

    def read_articles(lake: Lake) -> DataFrame:
        matches = articles.find_ticker_matches(
            lake.read("feed_entries"),
            lake.read("feeds"),
            lake.symbols(),
            entries_per_feed,
        )
        return articles.to_articles(matches)

    def with_page_texts(lake: Lake, new_articles: DataFrame) -> DataFrame:
        new_articles = materialize(new_articles)
        page_requests = read_pages_for_urls(
            lake, pages.get_urls_without_content(new_articles)
        )
        return pages.fill_missing_content(
            new_articles, pages.lookup_missing_texts(new_articles, page_requests)
        )

    return Source(
        name="RSS",
        label="RSS News",
        table=NEWS,
        landed="feed_entries",
        documents=read_articles,
        order=articles.MERGE_ORDER,
        complete=with_page_texts,
    )


def rss_source(
    entries_per_feed: int = articles.ENTRIES_PER_FEED,
    parse: Callable[[DataFrame], DataFrame] = feeds.parse_rss_entries,
) -> Source:
    """Build a news source for feeds landed as raw text. Malformed responses are quarantined."""
    base_source = news_source(entries_per_feed)

    def read_articles(lake: Lake) -> DataFrame:
        return base_source.documents(
            lake.using(feed_entries=parse(lake.read("feed_documents")))
        )

    return replace(
        base_source,
        landed="feed_documents",
        documents=read_articles,
        rejects=lambda lake: feeds.find_malformed_documents(
            lake.read("feed_documents")
        ),
    )


def filings_source(
    filings_per_form: int | None = filings.FILINGS_PER_FORM,
    max_characters: int = filing_text.MAX_CHARACTERS,
    labels: filing_text.HeaderLabels = filing_text.SGML_LABELS,
    mend: bool = False,
    keys_only: bool = False,
) -> Source:
    """Build a source of each ticker's latest filings as plain text.

    If `filings_per_form` is None, all filings are selected. The selected files are read once. Most
    filings in a run are already stored and only go through the cheap noise check; text and headers
    are extracted for new filings only. `mend` strips embedded binary files and malformed markup
    first. `keys_only` skips text extraction, which is not needed to preview a merge.
    """

    def read_filings(lake: Lake) -> DataFrame:
        files = lake.read("filing_files")
        selected = filings.select_files_to_ingest(
            files, lake.symbols(), filings_per_form
        )
        if not keys_only:
            selected = materialize(selected)
            selected = with_new_flag(
                selected, lookup_stored_keys(lake.table(FILINGS), selected), FILINGS
            )
        texts = filing_text.with_raw_text(filings.with_file_bytes(selected, files))
        texts = with_repaired_text(texts) if mend else texts
        if keys_only:
            flagged = filing_text.with_noise_flag(texts)
        else:
            flagged = filing_text.to_filings(texts, max_characters, labels)
        return flagged.filter("NOT is_noise").drop("is_noise")

    return Source(
        name="SEC",
        label="SEC Filings",
        table=FILINGS,
        landed="filing_files",
        documents=read_filings,
        order=filings.OFFER_ORDER,
        forms=FORMS,
        row_id="file_id",
    )
