"""Text models for headlines and filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    date_sub,
    get,
    least,
    length,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from tickerloom.execution import materialize, repartition_if_small
from tickerloom.functions.symbols import extract_candidate_symbols
from tickerloom.functions.text import WORD, words
from tickerloom.lake import LakeLike, Lake
from tickerloom.learning import supervised
from tickerloom.learning.unsupervised import with_topics
from tickerloom.operators.joins import lookup_join
from tickerloom.plans.research.reactions import news_price_reaction


def headline_tone_model(
    spark: SparkSession, data: LakeLike, test_days: int = 14, min_headlines: int = 5
) -> DataFrame:
    """Score each headline by the probability that its text coincides with a price increase.

    The latest `test_days` are held out. Ticker symbols are stripped from the headlines so that the
    model learns from the language rather than from which stocks happened to rise. Terms in fewer
    than `min_headlines` training rows get no weight, to avoid overfitting.
    """
    lake = Lake.open(spark, data)
    news = lake.news()
    labeled = (
        news_price_reaction(spark, lake)
        .join(news.select("url", "title"), "url")
        .withColumn("rose", nullifzero("reaction") > 0)
        .withColumn("today", news.agg(F.max("fetched_at").cast("date")).scalar())
    )
    labeled = supervised.with_split(
        labeled, "rose", col("news_day") > date_sub("today", test_days)
    )
    labeled = materialize(labeled.select("url", "ticker", "split", "rose", "title"))
    cleaned_title = when(_is_uppercase_title(), labeled.title).otherwise(
        regexp_replace("title", r"\b[A-Z]++\b", "")
    )
    featurized = supervised.with_term_features(
        labeled, words(cleaned_title), min_headlines
    )
    scored = supervised.with_probability(featurized, "rose", "tone", penalty=0.1)
    return scored.drop("title", "features")


def symbol_disambiguation(
    spark: SparkSession, data: LakeLike, min_uses: int = 5
) -> DataFrame:
    """Estimate the probability that each candidate symbol in a headline refers to a company.

    Known tickers are the positive examples. Features describe a token's context and shape, never
    the token itself, so the model generalizes to unknown tickers while rejecting the Q in 'Q3'.
    Unknown tickers are labeled negative, which scales all scores down uniformly; dividing by the
    mean score of the known tickers corrects for this (positive-unlabeled learning, Elkan and Noto,
    2008). Context terms seen fewer than `min_uses` times in training get no weight.
    """
    lake = Lake.open(spark, data)
    tickers = lake.symbols().select("ticker").union(lake.stocks().select("ticker"))
    known_symbols = tickers.select(
        regexp_extract("ticker", WORD, 0).alias("tag")
    ).distinct()
    candidates = _extract_symbol_contexts(repartition_if_small(lake.news(), "url"))
    candidates = lookup_join(
        candidates, known_symbols.selectExpr("tag", "true AS is_known"), "tag", "left"
    ).fillna(False)
    candidates = materialize(
        supervised.with_split(candidates, "is_known", supervised.is_held_out("tag"))
    )
    featurized = supervised.with_term_features(candidates, candidates.context, min_uses)
    scored = supervised.with_probability(featurized, "is_known", "score", penalty=0.1)
    (mean_known_score,) = (
        scored.filter("is_known AND split = 'train'").agg(avg("score")).first()
    )
    probability = least(F.max("score") / (mean_known_score or 1.0), lit(1.0))
    return scored.groupBy("url", "tag", "split", "is_known").agg(
        probability.alias("company_probability"),
        (probability >= 0.5).alias("is_company"),
    )


def filing_topics(
    spark: SparkSession, data: LakeLike, topics: int = 10, max_share: float = 0.3
) -> DataFrame:
    """Fit a topic model to the filing texts and return each filing's weight for each topic.

    A filing's weights sum to 1. `topic_terms` holds a topic's top terms, for use as a label.
    Terms in more than `max_share` of the filings are treated as boilerplate and excluded.
    """
    filings = Lake.open(spark, data).filings()
    documents = filings.select("accession_number", "ticker", "filing_type", "content")
    return with_topics(
        repartition_if_small(documents, "accession_number"),
        "content",
        topics,
        max_share,
    )


def _is_uppercase_title() -> Column:
    return ~col("title").rlike("[a-z]")


def _extract_symbol_contexts(news: DataFrame) -> DataFrame:
    """Return the `url`, `tag` and `context` terms for each occurrence of a candidate symbol."""
    # Word and separator tokens alternate, so offsets 1 and 2 select one of each.
    tokens = regexp_extract_all("title", lit(f"{WORD}|[^A-Za-z]+"), 0)
    candidates = (
        news.select(
            "url",
            "title",
            tokens.alias("pieces"),
            extract_candidate_symbols("title").alias("tags"),
        )
        .selectExpr("*", "posexplode(pieces) AS (place, tag)")
        .filter("array_contains(tags, tag)")
    )

    def build_context_feature(offset: int) -> Column:
        token = translate(
            get("pieces", candidates.place + offset), "123456789", "0" * 9
        )
        normalized = when(token.rlike(r"\A[A-Z]+\z"), "CAPITALS").otherwise(
            lower(token)
        )
        return concat_ws(":", lit(offset), normalized)

    shape_feature = concat_ws(":", lit("length"), length("tag"), _is_uppercase_title())
    context = array(shape_feature, *map(build_context_feature, (-2, -1, 1, 2)))
    return candidates.select("url", "tag", context.alias("context"))
