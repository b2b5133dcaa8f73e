"""Graph analysis of watchlist tickers that are mentioned in the same articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, sha2, to_json

from tickerloom.execution import materialize
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import graph
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.mentions import (
    aggregate_co_mentions,
    mentions,
    count_ticker_pairs,
    build_co_mention_edges,
)
from tickerloom.operators.watchlist import filter_to_watchlist


def ticker_co_mentions(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Compute co-mention counts and Jaccard similarity for pairs of watchlist tickers.

    `jaccard` divides the articles that mention both tickers by those that mention either, so a
    frequently mentioned ticker does not appear similar to every other ticker.
    """
    lake = Lake.open(spark, data)
    totals = mentions(lake.news()).groupBy("ticker").count()
    pairs = count_ticker_pairs(aggregate_co_mentions(lake.news(), lake.symbols()))
    pairs = lookup_join(pairs, totals.toDF("ticker_a", "total_a"), "ticker_a")
    pairs = lookup_join(pairs, totals.toDF("ticker_b", "total_b"), "ticker_b")
    jaccard_sql = "articles / (total_a + total_b - articles) AS jaccard"
    return pairs.selectExpr(
        "ticker_a", "ticker_b", "articles", jaccard_sql, "last_seen"
    )


def co_mention_groups(
    spark: SparkSession, data: LakeLike, min_articles: int = 2
) -> DataFrame:
    """Group watchlist tickers into connected components of the co-mention graph.

    Two tickers share an edge if at least `min_articles` articles mention both. The group ID is the
    component's smallest ticker. An isolated ticker forms its own group.
    """
    lake = Lake.open(spark, data)
    edges = build_co_mention_edges(
        materialize(aggregate_co_mentions(lake.news(), lake.symbols())), min_articles
    )
    return graph.label_components(lake.symbols(), "ticker", edges).selectExpr(
        "ticker", "component AS group_id", "component_size AS group_size"
    )


def co_mention_rank(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Compute PageRank for watchlist tickers, weighting edges by shared article count.

    High `centrality` indicates a company that is often mentioned with other widely covered
    companies. The values sum to 1 across tickers with at least one co-mention.
    """
    lake = Lake.open(spark, data)
    ticker_sets = materialize(aggregate_co_mentions(lake.news(), lake.symbols()))
    endpoints = count_ticker_pairs(ticker_sets).selectExpr(
        "stack(2, ticker_a, ticker_b) AS ticker"
    )
    ranks = graph.page_rank(ticker_sets.select("tickers", "articles")).toDF(
        "ticker", "centrality"
    )
    return (
        endpoints.groupBy("ticker")
        .agg(count("*").alias("neighbours"))
        .join(ranks, "ticker")
    )


def event_exposure_hops(
    spark: SparkSession, data: LakeLike, hours: int = 168
) -> DataFrame:
    """Count the co-mention hops from each ticker to the nearest ticker with a recent 8-K.

    An 8-K is recent if it was fetched less than `hours` before the latest 8-K of any watchlist
    ticker.
    """
    lake = Lake.open(spark, data)
    filings_8k = filter_to_watchlist(
        lake.filings().filter("filing_type = '8-K'"), lake.symbols()
    )
    source_tickers = (
        filings_8k.withColumn("latest", filings_8k.agg(F.max("fetched_at")).scalar())
        .filter(f"fetched_at > latest - INTERVAL {hours:d} HOURS")
        .select("ticker")
        .distinct()
    )
    memberships = (
        aggregate_co_mentions(lake.news(), lake.symbols())
        .withColumn("set_id", sha2(to_json("tickers"), 256))
        .select("set_id", explode("tickers"))
    )
    return graph.multi_source_bfs(memberships, source_tickers).toDF(
        "ticker", "hops", "nearest_origin"
    )
