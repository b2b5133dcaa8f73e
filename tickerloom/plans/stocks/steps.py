"""Intermediate steps from payloads to stock rows, each exposed as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.execution import materialize
from tickerloom.ingest import stock_source
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import quotes
from tickerloom.operators.bars import with_price_history
from tickerloom.operators.conform import filter_accepted, conform
from tickerloom.operators.fetches import deduplicate_fetches
from tickerloom.schemas import STOCKS


def quote_validity_filter(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Keep the payloads that are JSON objects with a `symbol` or `shortName` key."""
    payloads = deduplicate_fetches(Lake.open(spark, data).read("quote_payloads"))
    return (
        quotes.with_parsed_payload(payloads)
        .filter(quotes.identity_reject_reason().isNull())
        .drop("members")
    )


def quote_fundamentals(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Parse each valid payload into typed profile, valuation, growth, risk and analyst fields.

    Returns one row per fetch, including tickers not on the watchlist. Numbers may be encoded as
    strings. Payloads with no company identifier or with a value of the wrong type are dropped;
    `stock_input_quarantine` lists them.
    """
    return quotes.extract_fundamentals(Lake.open(spark, data).read("quote_payloads"))


def quote_fallbacks(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Resolve the company name and price in watchlist tickers' payloads using fallback fields."""
    accepted = filter_accepted(stock_source().offers(Lake.open(spark, data)))
    return accepted.select("fetch_id", "ticker", "company_name", "current_price")


def fundamentals_project(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Select the twenty fields that are copied from a payload without any fallback."""
    return quote_fundamentals(spark, data).drop(
        "fetched_at", "company_name", "current_price"
    )


def stock_history_join(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Join each valid payload to the year of price bars from the same fetch."""
    lake = Lake.open(spark, data)
    fundamentals = quote_fundamentals(spark, lake)
    fetches = materialize(
        fundamentals.select("fetch_id", "ticker", "fetched_at", "company_name")
    )
    return with_price_history(fetches, lake.read("price_bars"))


def schema_conform(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Validate watchlist payloads against the stocks schema; report defaults and reject reasons."""
    validated = conform(stock_source().offers(Lake.open(spark, data)), STOCKS)
    return validated.selectExpr(
        "fetch_id",
        "ticker",
        "fetched_at",
        "nvl2(reject_reason, NULL, company_name) AS company_name",
        "source",
        "reject_reason",
    )
