"""Timing and volume of stored news coverage per ticker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    unix_date,
)

from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.mentions import mentions, with_published_time
from tickerloom.operators.picks import top_per_key
from tickerloom.operators.watchlist import filter_to_watchlist

_BASELINE_DAYS = 28
_SPIKE_FACTOR = 3
_SPIKE_MIN_ARTICLES = 3


def news_published_parse(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Parse raw publication dates into UTC timestamps and compute each article's fetch lag.

    `date_form` is 'iso', 'rfc822' or 'unknown'. An unknown date falls back to the fetch time and
    has a null lag.
    """
    return with_published_time(Lake.open(spark, data).news()).selectExpr(
        "url",
        "nvl2(stated_ts, if(contains(published_at, ','), 'rfc822', 'iso'), 'unknown') AS date_form",
        "published_ts",
        "bigint(fetched_at - stated_ts) AS lag_seconds",
    )


def recent_news_per_ticker(
    spark: SparkSession, data: LakeLike, articles: int = 10, days: int = 30
) -> DataFrame:
    """Return the latest articles per watchlist ticker within a lookback window of `days`.

    The window ends at the table's latest fetch rather than the current time, so the result is
    deterministic for a given table.
    """
    lake = Lake.open(spark, data)
    news = lake.news()
    recent = (
        with_published_time(news)
        .withColumn("now", news.agg(F.max("fetched_at")).scalar())
        .filter(f"published_ts > now - INTERVAL {days:d} DAYS AND published_ts <= now")
    )
    newest_first = [desc("published_ts"), "url"]
    ranked = top_per_key(
        mentions(recent), ["ticker"], newest_first, articles, "recency_rank"
    )
    return filter_to_watchlist(ranked, lake.symbols()).select(
        "ticker", "recency_rank", "url", "title", "source_name", "published_ts"
    )


def news_volume_spikes(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Count daily articles per watchlist ticker and flag spikes against a four-week baseline.

    A spike is a day with at least three articles and more than three times the daily mean of the
    preceding 28 days. `prior_articles` is the total over those 28 days.
    """
    lake = Lake.open(spark, data)
    daily_counts = (
        mentions(with_published_time(lake.news()))
        .groupBy("ticker", "news_day")
        .agg(
            count("*").alias("articles"), count_distinct("source_name").alias("outlets")
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy(unix_date("news_day"))
    prior_count = coalesce(
        F.sum("articles").over(ticker_window.rangeBetween(-_BASELINE_DAYS, -1)), lit(0)
    )
    is_spike = (col("articles") >= _SPIKE_MIN_ARTICLES) & (
        col("articles") * _BASELINE_DAYS > col("prior_articles") * _SPIKE_FACTOR
    )
    with_baseline = filter_to_watchlist(daily_counts, lake.symbols()).withColumn(
        "prior_articles", prior_count
    )
    return with_baseline.withColumn("is_spike", is_spike)


def unlisted_symbols(spark: SparkSession, data: LakeLike) -> DataFrame:
    """List tags that are not on the watchlist, as watchlist or stop word candidates.

    A tag that is in the stocks table (`has_stock`) or is often an article's first tag (`as_primary`)
    is likely a real company. A frequent tag with neither signal is likely an abbreviation.
    """
    lake = Lake.open(spark, data)
    return (
        mentions(lake.news())
        .groupBy("ticker")
        .agg(
            count("*").alias("articles"),
            expr("count_if(ticker = tickers_mentioned[0]) AS as_primary"),
            count_distinct("source_name").alias("outlets"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .join(lake.symbols(), "ticker", "left_anti")
        .join(lake.stocks().selectExpr("ticker", "true AS has_stock"), "ticker", "left")
        .fillna({"has_stock": False})
        .withColumnRenamed("ticker", "tag")
    )
