"""Feed quality metrics: volume, duplicates, revisions and overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    min_by,
    struct,
    when,
)

from tickerloom.execution import materialize
from tickerloom.functions.dates import run_day
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import articles
from tickerloom.operators.articles import ARRIVAL_ORDER, ENTRY_KEY
from tickerloom.operators.graph import connected_components
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordered import with_run_number


def news_drop_funnel(
    spark: SparkSession,
    data: LakeLike,
    entries_per_feed: int = articles.ENTRIES_PER_FEED,
) -> DataFrame:
    """Count new and dropped entries per run and feed, broken down by drop reason.

    Each entry is counted under the first check it fails: 'unknown_feed', 'over_cap', 'no_url',
    'no_title', 'unmatched' or 'already_stored'. The rest are 'new'.
    """
    lake = Lake.open(spark, data)
    drop_reason = (
        when(isnull("feed_kind"), "unknown_feed")
        .when(col("entry_pos") >= entries_per_feed, "over_cap")
        .when(articles.entry_url().isNull(), "no_url")
        .when(articles.entry_title().isNull(), "no_title")
    )
    candidates = (
        lake.read("feed_entries")
        .join(lake.read("feeds"), "feed_id", "left")
        .withColumns(
            {"run_day": run_day(), "url": articles.entry_url(), "flaw": drop_reason}
        )
        .withColumn("ticker", explode_outer(articles.candidate_tickers()))
    )
    entries = (
        lookup_join(candidates, lake.symbols(), "ticker", "left")
        .groupBy(*ENTRY_KEY, "run_day", "feed_id", "url", "flaw")
        .agg(
            expr(
                "coalesce(flaw, if(count(ticker_ord) = 0, 'unmatched', NULL)) AS dropped"
            )
        )
    )
    stored_urls = lake.news().selectExpr("url", "'already_stored' AS stored")
    return (
        entries.groupBy("run_day", "feed_id", "dropped", "url")
        .count()
        .join(stored_urls, "url", "left")
        .groupBy(
            "run_day", "feed_id", expr("coalesce(dropped, stored, 'new') AS outcome")
        )
        .agg(F.sum("count").alias("entries"), count("url").alias("urls"))
    )


def headline_revisions(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Track headline changes after an article is first seen, which the news table does not record.

    Returns one row per title change between consecutive entries for a URL, across all feeds.
    Reverting to an earlier title also counts as a change.
    """
    entries = articles.with_url(Lake.open(spark, data).read("feed_entries"))
    titles = articles.with_clean_title(entries).select("url", *ARRIVAL_ORDER, "title")
    revised_urls = (
        titles.select("url", "title")
        .distinct()
        .groupBy("url")
        .count()
        .filter("count > 1")
    )
    title_history = lookup_join(titles, revised_urls, "url", "left_semi").distinct()
    return (
        with_run_number(title_history, ["url"], ARRIVAL_ORDER, ["title"])
        .filter("title != previous.title")
        .selectExpr(
            "url",
            "int(run - 1) AS revision",
            "previous.title AS old_title",
            "title AS new_title",
            "fetched_at AS changed_at",
        )
    )


def feed_overlap(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Count the articles shared by each pair of feeds and how often each feed delivered first.

    Each URL is reduced to the arrival order of its feeds, with at most one item per feed. URLs
    with the same order are aggregated first, so only the counts are exploded into feed pairs.
    """
    arrivals_by_url = (
        articles.with_url(Lake.open(spark, data).read("feed_entries"))
        .groupBy("url", "feed_id")
        .agg(F.min("fetched_at").alias("at"))
        .groupBy("url")
        .agg(expr("sort_array(collect_list(struct(at, feed_id))) AS seen"))
    )
    ranks_sql = "transform(seen, s -> struct(s.feed_id, array_position(seen.at, s.at) AS place))"
    ranking_counts = materialize(
        arrivals_by_url.selectExpr(f"{ranks_sql} AS places").groupBy("places").count()
    )
    feed_ranks = ranking_counts.selectExpr("*", "inline(places) AS (feed_a, place_a)")
    url_counts = feed_ranks.groupBy("feed_a").agg(F.sum("count").alias("urls_a"))
    pairs = (
        feed_ranks.selectExpr("*", "inline(places) AS (feed_b, place_b)")
        .filter("feed_a < feed_b")
        .groupBy("feed_a", "feed_b")
        .agg(
            F.sum("count").alias("shared_urls"),
            expr("sum(if(place_a < place_b, count, 0)) AS a_first"),
            expr("sum(if(place_b < place_a, count, 0)) AS b_first"),
        )
    )
    return (
        pairs.join(url_counts, "feed_a")
        .join(url_counts.toDF("feed_b", "urls_b"), "feed_b")
        .withColumn("jaccard", expr("shared_urls / (urls_a + urls_b - shared_urls)"))
        .select("feed_a", "feed_b", "shared_urls", "jaccard", "a_first", "b_first")
    )


def article_identity_groups(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Group URLs that refer to the same article, linking them transitively by shared GUIDs.

    The canonical URL is the URL of the article's earliest entry.
    """
    url_guids = materialize(
        articles.with_url(Lake.open(spark, data).read("feed_entries"))
        .groupBy("url", "guid")
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    # Linking each URL to one hub URL per GUID yields the same components as linking all pairs.
    hubs = url_guids.filter("guid != ''").groupBy("guid").agg(F.min("url").alias("hub"))
    edges = lookup_join(url_guids, hubs, "guid").select("url", "hub")
    urls = (
        url_guids.groupBy("url")
        .agg(F.min("arrival").alias("arrival"))
        .join(connected_components(edges).toDF("url", "component"), "url", "left")
        .withColumn("article", coalesce("component", "url"))
    )
    groups = urls.groupBy("article").agg(
        min_by("url", "arrival").alias("canonical_url"), count("*").alias("urls")
    )
    return lookup_join(urls, groups, "article").select("url", "canonical_url", "urls")


def approx_distinct_articles(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Estimate each feed's distinct article count per day and trailing week, within about 1%.

    Entries are scanned once. Weekly estimates come from merging the daily HyperLogLog sketches.
    """
    daily_sketches = (
        articles.with_url(Lake.open(spark, data).read("feed_entries"))
        .groupBy("feed_id", run_day())
        .agg(hll_sketch_agg("url", 14).alias("sketch"))
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("feed_id", date_add("run_day", "age").alias("run_day"))
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_urls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_urls"),
        )
        .filter("day_urls IS NOT NULL")
    )
