"""Per-stock briefings and document search for analysts."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tickerloom.execution import materialize, repartition_if_small, with_column_once
from tickerloom.functions.numbers import relative_difference
from tickerloom.functions.text import WORD
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.mentions import mentions, with_published_time
from tickerloom.operators.picks import top_per_key

_LATEST_REPORTS = {
    "latest_annual": "10-K",
    "latest_quarterly": "10-Q",
    "latest_current": "8-K",
}

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def ticker_dossier(
    spark: SparkSession, data: LakeLike, headlines: int = 5
) -> DataFrame:
    """Return one briefing row per stock with its valuation, latest headlines and latest filings.

    `upside` is the relative difference between the mean analyst target and the current price. The
    `latest_` columns hold the accession numbers of the most recent 10-K, 10-Q and 8-K.
    """
    lake = Lake.open(spark, data)
    news = lake.news()
    article_counts = mentions(news).groupBy("ticker").agg(count("*").alias("articles"))
    ticker_news = mentions(with_published_time(news))
    latest_news = top_per_key(
        ticker_news, ["ticker"], [desc("published_ts"), "url"], headlines, "n"
    )
    latest_headlines = latest_news.groupBy("ticker").agg(
        sort_array(collect_list(struct("n", "title", "url"))).alias("stories")
    )
    recency_key = struct("filed_date", "fetched_at", "accession_number")
    latest_filing_aggs = (
        F.max(when(col("filing_type") == form, recency_key))["accession_number"].alias(
            name
        )
        for name, form in _LATEST_REPORTS.items()
    )
    latest_filings = lake.filings().groupBy("ticker").agg(*latest_filing_aggs)
    stocks = lake.stocks().select(
        "ticker",
        "company_name",
        "sector",
        "current_price",
        "trailing_pe",
        "recommendation",
        relative_difference("target_mean_price", "current_price").alias("upside"),
    )
    return (
        stocks.join(article_counts, "ticker", "left")
        .join(latest_headlines, "ticker", "left")
        .join(latest_filings, "ticker", "left")
        .selectExpr(
            *stocks.columns,
            "coalesce(articles, 0) AS articles",
            "coalesce(stories.title, array()) AS headlines",
            "coalesce(stories.url, array()) AS news_urls",
            *_LATEST_REPORTS,
        )
    )


def context_search(
    spark: SparkSession,
    data: LakeLike,
    terms: Sequence[str] = ("supply", "shortage", "tariff", "recall"),
    hits: int = 3,
) -> DataFrame:
    """Return each stock's top articles and filings for the search terms, ranked by BM25.

    Terms match whole words, case-insensitively. Articles and filings are scored as a single corpus,
    so their scores are comparable. At most `hits` documents are returned per stock, and documents
    with no matching term are excluded.
    """
    lake = Lake.open(spark, data)
    news = lake.news().selectExpr(
        "'news' AS kind",
        "url AS doc_key",
        "tickers_mentioned",
        "concat_ws(' ', title, content) AS text",
    )
    filings = lake.filings().selectExpr(
        "'filing'", "accession_number", "array(ticker)", "content"
    )
    scored = _with_bm25_score(
        repartition_if_small(news.union(filings), "doc_key"), terms
    )
    sort_order = [F.round("score", 6).desc(), "kind", "doc_key"]
    ranked = top_per_key(mentions(scored), ["ticker"], sort_order, hits, "hit_rank")
    stock_hits = ranked.join(lake.stocks(), "ticker", "left_semi")
    return stock_hits.select("ticker", "hit_rank", "kind", "doc_key", "score")


def _with_bm25_score(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the documents that match any term, with a BM25 `score`. Scans each `text` once."""
    query = terms if isinstance(terms, str) else " ".join(terms)
    tokens = sorted({token.lower() for token in re.findall(WORD, query)})
    if not tokens:
        raise ValueError("The search terms hold no word")
    pattern = f"(?i)(?<![a-z])(?:{'|'.join(tokens)})(?![a-z])"
    matches = transform(regexp_extract_all("text", lit(pattern), 0), lambda x: lower(x))
    term_counts = materialize(
        with_column_once(documents, "found", matches).selectExpr(
            "* EXCEPT (text, found)",
            f"regexp_count(text, '{WORD}') AS length",
            *(
                f"size(found) - size(array_remove(found, '{token}')) AS f_{token}"
                for token in tokens
            ),
        )
    )
    num_docs, mean_length, *doc_freqs = term_counts.selectExpr(
        "count(*)", "avg(length)", *(f"count_if(f_{token} > 0)" for token in tokens)
    ).first()

    relative_length = col("length") / (mean_length or 1)
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    score = lit(0.0)
    for token, doc_freq in zip(tokens, doc_freqs, strict=True):
        idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        tf = col(f"f_{token}")
        score += idf * (_BM25_K1 + 1) * tf / (tf + length_norm)
    return term_counts.withColumn("score", score).filter("score > 0")
