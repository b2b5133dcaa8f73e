"""The list of symbols to crawl. It grows with the data, so it is never forced to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tickerloom.operators.joins import lookup_join


def listings(watchlist: DataFrame) -> DataFrame:
    """Return every watchlist row with its `ticker`: the raw symbol, upper-cased but not trimmed."""
    return watchlist.selectExpr(
        "ticker_ord", "ticker_raw", "upper(ticker_raw) AS ticker"
    )


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return one row per `ticker` with its first position, `listings` count and last `spelling`."""
    return (
        listings(watchlist)
        .filter("ticker_raw IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.min("ticker_ord").alias("ticker_ord"),
            count("*").alias("listings"),
            max_by("ticker_raw", "ticker_ord").alias("spelling"),
        )
    )


def filter_to_watchlist(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose `ticker` is in `symbols`."""
    return lookup_join(df, symbols.select("ticker"), "ticker", "left_semi")


def join_watchlist(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows for watchlist tickers and add their `ticker_ord` and `listings` count."""
    return lookup_join(df, symbols.select("ticker", "ticker_ord", "listings"), "ticker")
