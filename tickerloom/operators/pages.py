"""Backfill article content missing from feeds using the fetched article pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from tickerloom.execution import materialize, with_column_once
from tickerloom.functions.markup import extract_paragraph_text
from tickerloom.functions.text import first_non_empty
from tickerloom.operators.joins import lookup_join, prefilter_by_keys
from tickerloom.operators.picks import first_per_key

REQUEST_ORDER = ("fetched_at", "request_id")

_HOUR_BUCKET = "(fetched_at - timestamp_ntz'0001-01-01') div INTERVAL 1 HOUR"
_END_OF_HOUR_SENTINEL = "timestamp_ntz'9999-12-31'"


def got_page() -> Column:
    """Return a predicate that matches successful requests with a response body."""
    return expr("http_status < 400 AND html IS NOT NULL")


def get_first_successful_requests(requests: DataFrame) -> DataFrame:
    """Return the first successful request for each URL."""
    return first_per_key(requests.filter(got_page()), ["url"], REQUEST_ORDER)


def extract_page_texts(requests: DataFrame) -> DataFrame:
    """Extract the paragraph text of each URL's first page as `content` (null if there is none)."""
    pages = with_column_once(
        get_first_successful_requests(requests),
        "content",
        extract_paragraph_text("html"),
    )
    return pages.select("url", "request_id", "content")


def get_urls_without_content(articles: DataFrame) -> DataFrame:
    """Return the `url` of each article with null or empty `content`."""
    return articles.filter(first_non_empty("content").isNull()).select("url")


def lookup_missing_texts(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `url` and `page_text` for articles without `content`.

    Matching requests are identified using narrow columns only. Response bodies are then read only
    for that request ID range and prefiltered during the scan, so their single shuffle includes few
    unneeded pages.
    """
    successful_requests = requests.filter("http_status < 400").select(
        "url", "request_id"
    )
    target_urls = materialize(
        lookup_join(
            successful_requests, get_urls_without_content(articles), "url", "left_semi"
        )
        .groupBy("url")
        .agg(F.min("request_id").alias("least"), F.max("request_id").alias("greatest"))
    )
    num_urls, min_id, max_id = target_urls.selectExpr(
        "count(*)", "min(least)", "max(greatest)"
    ).first()
    in_range = requests.filter(col("request_id").between(min_id, max_id))
    texts = extract_page_texts(
        prefilter_by_keys(in_range, target_urls, "url", num_urls)
    ).filter("content IS NOT NULL")
    return texts.join(target_urls, "url").selectExpr("url", "content AS page_text")


def fill_missing_content(articles: DataFrame, texts: DataFrame) -> DataFrame:
    """Fill article `content` from the output of `lookup_missing_texts`."""
    joined = articles.join(texts, "url", "left")
    return joined.withColumn("content", coalesce("page_text", "content")).drop(
        "page_text"
    )


def backfill_content(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Backfill missing `content` with the text of each article's page."""
    articles = materialize(articles)
    return fill_missing_content(articles, lookup_missing_texts(articles, requests))


def join_next_page_within_hour(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """As-of join each entry to the first page for its `url` in [fetched_at, fetched_at + 1 hour].

    Joining on URL alone would produce a cross product of a popular article's entries and pages.
    Instead, both are aggregated to one row per URL and timestamp, then scanned in reverse time
    order in windows partitioned by hour. Each page is also replicated to the previous hour bucket.
    """
    page_events = pages.selectExpr(
        "url",
        f"stack(2, {_HOUR_BUCKET}, fetched_at, {_HOUR_BUCKET} - 1, {_END_OF_HOUR_SENTINEL}) AS (hour, instant)",
        "struct(fetched_at, request_id) AS page",
        "false AS is_asked",
    )
    entry_events = entries.selectExpr("url", _HOUR_BUCKET, "fetched_at", "NULL", "true")
    events = (
        page_events.union(entry_events)
        .groupBy("url", "hour", "instant")
        .agg(F.min("page").alias("page"), F.max("is_asked").alias("is_asked"))
    )
    lookahead_window = Window.partitionBy("url", "hour").orderBy(desc("instant"))
    matches = (
        events.withColumn("page", F.min("page").over(lookahead_window))
        .filter("is_asked AND page.fetched_at <= instant + INTERVAL 1 HOUR")
        .selectExpr(
            "url",
            "instant AS fetched_at",
            "page.request_id",
            "page.fetched_at AS page_fetched_at",
        )
    )
    return lookup_join(entries, matches, ["url", "fetched_at"], "left")
