"""Maintenance jobs that backfill data omitted by the insert-only news merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, struct

from tickerloom.execution import materialize
from tickerloom.ingest import news_source
from tickerloom.ingest.page_files import read_pages_for_urls
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import pages
from tickerloom.operators.mentions import mentions
from tickerloom.operators.merge import filter_new_rows
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.watchlist import filter_to_watchlist
from tickerloom.schemas import NEWS, TableSpec

ARTICLE_TICKERS = TableSpec(
    "article_tickers",
    """
    url string NOT NULL, ticker string NOT NULL, in_store boolean, matched_runs bigint,
    first_seen timestamp_ntz
    """,
    keys=("url", "ticker"),
)


def scrape_worklist(spark: SparkSession, data: LakeLike) -> DataFrame:
    """List the pages to fetch or retry for new articles that have no content.

    `attempts`, `last_status` and `last_tried_at` let a crawler distinguish unattempted pages from
    failing ones and apply backoff to retries.
    """
    lake = Lake.open(spark, data)
    source = news_source()
    first_matches = first_per_key(source.offers(lake), ["url"], source.order)
    missing_content = materialize(
        first_matches.filter("content IS NULL").select("url", "ticker", "fetched_at")
    )
    request_stats = (
        lake.read("article_pages")
        .withColumn("got_page", pages.got_page())
        .groupBy("url")
        .agg(
            bool_or("got_page").alias("has_page"),
            count("*").alias("attempts"),
            max_by("http_status", struct(*pages.REQUEST_ORDER)).alias("last_status"),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )
    return (
        filter_new_rows(missing_content, lake.news(), NEWS)
        .withColumnRenamed("fetched_at", "seen_at")
        .join(request_stats, "url", "left")
        .filter("has_page IS NOT TRUE")
        .fillna({"attempts": 0})
        .drop("has_page")
    )


def news_content_repair(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Backfill missing content in stored articles from pages that were fetched later.

    Ingestion never updates a stored article, so one whose page was unavailable at the time would
    otherwise stay empty. Returns the rewritten table, with `repaired` flagging the backfilled rows.
    """
    lake = Lake.open(spark, data)
    table = lake.table(NEWS)
    requests = read_pages_for_urls(lake, pages.get_urls_without_content(table.read()))
    page_texts = materialize(pages.lookup_missing_texts(table.read(), requests))
    updated_news = table.overwrite(pages.fill_missing_content(table.read(), page_texts))
    repaired_urls = page_texts.selectExpr("url", "true AS repaired")
    return updated_news.join(repaired_urls, "url", "left").fillna({"repaired": False})


def article_ticker_links(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Write the bridge table between articles and watchlist tickers, including later matches.

    The news table stores only the tags from an article's first ticker match. `in_store` indicates
    whether a link is among the stored tags, and `matched_runs` counts the runs that matched it.
    """
    lake = Lake.open(spark, data)
    link_cols = ("url", "ticker", "fetched_at")
    tagged = filter_to_watchlist(mentions(lake.news()), lake.symbols()).selectExpr(
        *link_cols, "true AS is_tag"
    )
    matched = news_source().offers(lake).selectExpr(*link_cols, "false")
    links = (
        tagged.union(matched)
        .groupBy("url", "ticker")
        .agg(
            bool_or("is_tag").alias("in_store"),
            count_if(~col("is_tag")).alias("matched_runs"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return lake.table(ARTICLE_TICKERS).overwrite(links)
