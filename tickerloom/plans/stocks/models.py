"""Models trained on the stocks table. A fixed 20% of tickers is held out as the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from tickerloom.functions.numbers import is_finite
from tickerloom.functions.text import words
from tickerloom.lake import LakeLike, Lake
from tickerloom.learning import supervised
from tickerloom.learning.unsupervised import with_clusters
from tickerloom.operators.sectors import BUY_RATINGS, OTHER_RATINGS

PEER_MEASURES = (
    "revenue_growth",
    "profit_margins",
    "return_on_equity",
    "debt_to_equity",
    "beta",
)
RATING_MEASURES = (*PEER_MEASURES, "earnings_growth", "dividend_yield")


def sector_from_summary(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Predict each company's sector from its business summary, to impute missing sectors.

    `split` indicates whether a stock is in the training set, in the test set or unlabeled. Compare
    `sector` with `predicted_sector` on the 'test' rows to estimate accuracy.
    """
    stocks = Lake.open(spark, data).stocks().filter("business_summary != ''")
    stocks = supervised.with_split(stocks, "sector", supervised.is_held_out("ticker"))
    featurized = supervised.with_term_features(stocks, words(upper("business_summary")))
    predictions = supervised.with_predicted_class(
        featurized, "sector", "predicted_sector"
    )
    return predictions.select("ticker", "split", "sector", "predicted_sector")


def rating_from_fundamentals(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Predict the probability of a buy rating from fundamentals, including for unrated stocks.

    The features are growth, margins, debt, beta and yield; prices and price targets are never used.
    `is_buy` is the label derived from the analyst recommendation, and is null for unrated stocks.
    """
    rating = col("recommendation")
    is_buy = when(rating.isin(*BUY_RATINGS, *OTHER_RATINGS), rating.isin(*BUY_RATINGS))
    stocks = Lake.open(spark, data).stocks().withColumn("is_buy", is_buy)
    stocks = supervised.with_split(stocks, "is_buy", supervised.is_held_out("ticker"))
    featurized = supervised.with_scaled_features(stocks, RATING_MEASURES)
    scored = supervised.with_probability(
        featurized, "is_buy", "buy_probability", penalty=0.01
    )
    return scored.select("ticker", "split", "is_buy", "buy_probability")


def fundamental_peer_clusters(
    spark: SparkSession, data: LakeLike, clusters: int = 8
) -> DataFrame:
    """Cluster stocks into peer groups with similar growth, profitability, debt and risk.

    Use these groups for comparison when a sector is too broad. Stocks with a missing or non-finite
    measure are excluded. A large `distance` indicates an outlier that fits no cluster well.
    """
    stocks = Lake.open(spark, data).stocks().select("ticker", *PEER_MEASURES)
    for measure in PEER_MEASURES:
        stocks = stocks.filter(is_finite(measure))
    return with_clusters(stocks, PEER_MEASURES, clusters).drop(*PEER_MEASURES)
