"""Sector lookup and analyst rating categories from the stocks table."""

from pyspark.sql import DataFrame

from tickerloom.operators.joins import lookup_join

UNKNOWN = "unknown"

# The provider's analyst ratings. Any other value means that the stock is not rated.
BUY_RATINGS = ("strong_buy", "buy")
OTHER_RATINGS = ("hold", "underperform", "sell")


def with_sector(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the `sector` of each row's ticker, defaulting to 'unknown'."""
    joined = lookup_join(df, stocks.select("ticker", "sector"), "ticker", "left")
    return joined.fillna({"sector": UNKNOWN})
