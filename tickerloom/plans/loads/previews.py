"""Dry-run previews of source records and their merge actions. No tables are modified."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    grouping,
    lit,
)

from tickerloom.execution import run_in_parallel, materialize, new_scratch_path
from tickerloom.functions.dates import run_day
from tickerloom.ingest import Source, filings_source, news_source, stock_source
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.articles import find_ticker_matches, with_url
from tickerloom.operators.conform import filter_accepted, conform
from tickerloom.operators.merge import with_action, with_new_flag
from tickerloom.operators.watchlist import listings
from tickerloom.schemas import FORMS, NEWS
from tickerloom.store.key_index import lookup_stored_keys
from tickerloom.store.table import Table

_NEWS = news_source()
_FILINGS = filings_source(keys_only=True)
_SOURCES = (stock_source(), _NEWS, _FILINGS)


def merge_preview(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return the merge action (insert, replace or skip) for each incoming document.

    A document appears once for each watchlist row of its ticker.
    """
    lake = Lake.open(spark, data)
    previews = run_in_parallel(
        spark, *(partial(_preview_ingest, lake, source) for source in _SOURCES)
    )
    return reduce(DataFrame.union, previews)


def existing_key_split(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Classify incoming articles by whether the news merge would insert or skip them."""
    preview = _preview_ingest(Lake.open(spark, data), _NEWS)
    return preview.selectExpr("doc_key AS url", "ticker_ord", "fetched_at", "action")


def stored_url_lookup(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Flag the feed URLs that are missing from the news table, using an exact lookup.

    URLs are looked up in the table's key buckets to avoid shuffling the stored keys. If the table
    has not been written yet, the buckets are built in a scratch directory, one per core.
    """
    lake = Lake.open(spark, data)
    table, keys_per_bucket = lake.table(NEWS), None
    if not table.version.folders:
        urls = table.read().select("url")
        spec = replace(NEWS, ddl="url string NOT NULL")
        table = Table(spark, spec, new_scratch_path(spark, "urls"))
        keys_per_bucket = (
            table.overwrite(urls).count() // spark.sparkContext.defaultParallelism + 1
        )
    entries_by_url = with_url(lake.read("feed_entries")).groupBy("url")
    feed_urls = materialize(entries_by_url.agg(F.min("fetched_at").alias("first_seen")))
    return with_new_flag(
        feed_urls,
        lookup_stored_keys(table, feed_urls, keys_per_bucket=keys_per_bucket),
        NEWS,
    )


def ingest_run_summary(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Count the documents an ingestion run would receive and save, per source."""
    lake = Lake.open(spark, data)
    preview = merge_preview(spark, lake)
    totals = preview.groupBy("source").agg(
        count("*").alias("offered"), expr("count_if(action != 'skip') AS total_saved")
    )
    sources = (
        lake.read("watchlist")
        .agg(count("*").alias("tickers_count"))
        .withColumn("source", explode(lit([source.label for source in _SOURCES])))
    )
    return sources.join(totals, "source", "left").fillna(0)


def fetch_counts_rollup(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Count fetched documents per ticker and feed or form, including subtotals and zero counts.

    A zero count means a feed or form returned nothing for a ticker, which helps detect inactive
    symbols and broken feeds. Documents are counted even if they are already stored. Rows with
    `is_total` are subtotals across a source's channels.
    """
    lake = Lake.open(spark, data)
    symbols = lake.symbols()
    feeds = lake.read("feeds")
    feed_names = feeds.agg(collect_set("feed_name")).scalar()
    matches = find_ticker_matches(lake.read("feed_entries"), feeds, symbols)

    def to_count_rows(
        df: DataFrame, source: Source, channel: Column | str, increment: int
    ) -> DataFrame:
        selected = df.select("ticker", lit(source.label), channel, lit(increment))
        return selected.toDF("ticker", "source", "channel", "documents")

    # Zero-fill every symbol and channel. If there are no feeds, a null channel preserves the subtotal.
    count_rows = (
        to_count_rows(matches, _NEWS, "feed_name", 1)
        .union(to_count_rows(_FILINGS.offers(lake), _FILINGS, "filing_type", 1))
        .union(
            to_count_rows(
                symbols.withColumn("names", feed_names),
                _NEWS,
                explode_outer("names"),
                0,
            )
        )
        .union(to_count_rows(symbols, _FILINGS, explode(lit(list(FORMS))), 0))
    )
    source_keys = ["ticker", "source"]
    channel_keys = ["ticker", "source", "channel"]
    return (
        count_rows.groupingSets([channel_keys, source_keys], *channel_keys)
        .agg(
            (grouping("channel") == 1).alias("is_total"),
            F.sum("documents").alias("documents"),
        )
        .filter("is_total OR channel IS NOT NULL")
        .selectExpr(
            *source_keys, "is_total", "coalesce(channel, '') AS channel", "documents"
        )
    )


def _preview_ingest(lake: Lake, source: Source) -> DataFrame:
    spec = source.table
    order_cols = list(dict.fromkeys(["run_day", "ticker_ord", *source.order]))
    required_cols = {*spec.keys, *order_cols, "ticker", "fetched_at"} - {"ticker_ord"}
    documents = filter_accepted(conform(source.offers(lake), spec, spec.keys))
    documents = materialize(
        documents.withColumn("run_day", run_day()).select(sorted(required_cols))
    )
    incoming = documents.join(listings(lake.read("watchlist")), "ticker")
    return with_action(
        incoming, lookup_stored_keys(lake.table(spec), documents), spec, order_cols
    ).select(
        lit(source.label).alias("source"),
        col(*spec.keys).alias("doc_key"),
        "ticker_ord",
        "fetched_at",
        "action",
    )
