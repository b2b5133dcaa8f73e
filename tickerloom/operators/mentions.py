"""Ticker mentions and co-mentions derived from the tags of stored articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    md5,
    sort_array,
    to_json,
    unhex,
)

from tickerloom.execution import with_column_once
from tickerloom.functions.dates import parse_feed_timestamp
from tickerloom.operators.watchlist import filter_to_watchlist

# Ticker arrays are paired in chunks, so no row explodes into more than the chunk size squared.
_TICKERS_PER_CHUNK = 64


def with_published_time(news: DataFrame) -> DataFrame:
    """Add the parsed publication time `stated_ts`, plus non-null `published_ts` and `news_day`.

    If parsing fails, `stated_ts` is null and `published_ts` falls back to the fetch time.
    `news_day` is the date of `published_ts`.
    """
    return with_column_once(
        news, "stated_ts", parse_feed_timestamp("published_at")
    ).selectExpr(
        "*",
        "coalesce(stated_ts, fetched_at) AS published_ts",
        "date(coalesce(stated_ts, fetched_at)) AS news_day",
    )


def mentions(news: DataFrame) -> DataFrame:
    """Explode each article into one row per distinct `ticker` it is tagged with."""
    exploded = news.withColumn("ticker", explode(array_distinct("tickers_mentioned")))
    return exploded.filter("ticker IS NOT NULL")


def aggregate_co_mentions(news: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate articles by their set of watchlist `tickers`, keeping sets of two or more.

    `articles` is the article count and `last_seen` is the latest fetch time. Duplicate stories
    therefore increase a count instead of adding rows.
    """
    watchlist_mentions = filter_to_watchlist(
        mentions(news.filter("size(tickers_mentioned) > 1")), symbols
    )
    return (
        watchlist_mentions.groupBy("url", "fetched_at")
        .agg(sort_array(collect_list("ticker")).alias("tickers"))
        .filter("size(tickers) > 1")
        .groupBy("tickers")
        .agg(count("*").alias("articles"), F.max("fetched_at").alias("last_seen"))
    )


def count_ticker_pairs(ticker_sets: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_co_mentions` by ticker pair, with `ticker_a` < `ticker_b`.

    Long arrays are split into chunks, and the chunk pairs are shuffled before being exploded, so
    an article with thousands of tags is distributed across tasks.
    """
    agg_exprs = (
        F.sum("articles").alias("articles"),
        F.max("last_seen").alias("last_seen"),
    )
    chunk_pairs = (
        ticker_sets.selectExpr(
            "*", f"explode(sequence(1, size(tickers), {_TICKERS_PER_CHUNK})) AS a"
        )
        .selectExpr(
            "*", f"explode(sequence(a, size(tickers), {_TICKERS_PER_CHUNK})) AS b"
        )
        .groupBy(
            F.slice("tickers", "a", _TICKERS_PER_CHUNK).alias("piece_a"),
            F.slice("tickers", "b", _TICKERS_PER_CHUNK).alias("piece_b"),
        )
        .agg(*agg_exprs)
    )
    return (
        chunk_pairs.withColumn("ticker_a", explode("piece_a"))
        .withColumn("ticker_b", explode("piece_b"))
        .filter("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(*agg_exprs)
    )


def build_co_mention_edges(ticker_sets: DataFrame, min_articles: int) -> DataFrame:
    """Build enough edges to connect all pairs co-mentioned in at least `min_articles` articles.

    `ticker_sets` is the output of `aggregate_co_mentions`. A set that meets the threshold on its
    own becomes a star graph. Only the remaining sets are exploded into pairs, after pruning tickers
    they mention too rarely to be part of a qualifying pair.
    """
    is_frequent = col("articles") >= min_articles
    star_edges = ticker_sets.filter(is_frequent).selectExpr(
        "tickers[0]", "explode(tickers)"
    )
    set_id = unhex(md5(to_json("tickers")))
    members = with_column_once(
        ticker_sets.filter(~is_frequent), "set_id", set_id
    ).selectExpr("* EXCEPT (tickers)", "explode(tickers) AS ticker")
    totals = members.groupBy("ticker").agg(F.sum("articles").alias("articles"))
    pruned = filter_to_watchlist(members, totals.filter(is_frequent)).groupBy(
        "set_id", "articles", "last_seen"
    )
    pairs = count_ticker_pairs(
        pruned.agg(sort_array(collect_list("ticker")).alias("tickers"))
    )
    return pairs.filter(is_frequent).select("ticker_a", "ticker_b").union(star_edges)
