"""Watchlist coverage, crawl health and data quality checks for stocks, news and filings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    when,
)

from tickerloom.functions.dates import run_day
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.conform import check_schema
from tickerloom.operators.mentions import mentions
from tickerloom.operators.watchlist import listings
from tickerloom.schemas import FILINGS, FORMS, NEWS, STOCKS, TableSpec

# For each table, maps a check name to the SQL predicate that matches failing rows.
VALIDATION_CHECKS = {
    STOCKS.name: {
        "ticker_case": "ticker != upper(ticker)",
        "empty_name": "company_name = ''",
        "no_price": "coalesce(current_price, 0) = 0",
        "no_history": "size(price_history.volume) = 0",
    },
    NEWS.name: {
        "empty_title": "title = ''",
        "empty_url": "url = ''",
        "empty_published": "published_at = ''",
        "no_tickers": "size(array_compact(tickers_mentioned)) = 0",
    },
    FILINGS.name: {
        "unknown_form": f"filing_type NOT IN {FORMS}",
        "empty_content": "content = ''",
        "empty_filed_date": "filed_date = ''",
    },
}


def watchlist_scan(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return each watchlist row's position, raw symbol and upper-cased ticker."""
    return listings(Lake.open(spark, data).read("watchlist"))


def watchlist_coverage(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Report data coverage and freshness per watchlist ticker, to plan the next crawl.

    `listings` counts the symbol's watchlist entries, and `missing_forms` lists the form types with
    no stored filing.
    """
    lake = Lake.open(spark, data)
    stocks = lake.stocks().selectExpr("ticker", "fetched_at AS stock_fetched_at")
    news = (
        mentions(lake.news())
        .groupBy("ticker")
        .agg(count("*").alias("articles"), F.max("fetched_at").alias("last_article_at"))
    )
    supported_form = when(col("filing_type").isin(*FORMS), col("filing_type"))
    filings = (
        lake.filings()
        .groupBy("ticker")
        .agg(count("*").alias("filings"), collect_set(supported_form).alias("forms"))
    )
    missing_forms = array_except(lit(list(FORMS)), expr("coalesce(forms, array())"))
    return (
        lake.symbols()
        .select("ticker", "listings")
        .join(stocks, "ticker", "left")
        .join(news, "ticker", "left")
        .join(filings, "ticker", "left")
        .fillna(0)
        .withColumn("missing_forms", missing_forms)
        .drop("forms")
    )


def page_fetch_health(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Count page request outcomes per run and host, to identify sites that block or time out."""
    host = lower(regexp_extract("url", r"\A[A-Za-z]+://([^/?#]*)", 1)).alias("host")
    return (
        Lake.open(spark, data)
        .read("article_pages")
        .groupBy(run_day(), host)
        .agg(
            count("*").alias("requests"),
            expr("count_if(http_status BETWEEN 400 AND 499) AS refused"),
            expr("count_if(http_status >= 500) AS server_errors"),
            expr("count_if(http_status IS NULL) AS timeouts"),
            expr("count_if(http_status < 400) / count(*) AS success_rate"),
        )
    )


def store_validation(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return one row per stored record and failed validation check.

    Duplicate keys are reported as 'duplicate_key'. Raises SchemaMismatch if the files do not match
    the declared schema, since row-level checks would then be unreliable.
    """
    lake = Lake.open(spark, data)
    return reduce(
        DataFrame.union,
        (_find_validation_failures(lake, spec) for spec in (STOCKS, NEWS, FILINGS)),
    )


def _find_validation_failures(lake: Lake, spec: TableSpec) -> DataFrame:
    df = lake.table(spec).read()
    files = df.inputFiles()
    raw_df = lake.spark.read.parquet(*files, mergeSchema=True) if files else df
    check_schema(raw_df.drop(*spec.hidden).schema, spec)

    (key,) = spec.keys
    checks = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in VALIDATION_CHECKS[spec.name].items()
    )
    failures = df.selectExpr(key, f"explode(array_compact(array({checks}))) AS problem")
    duplicates = (
        df.groupBy(key).count().filter("count > 1").selectExpr(key, "'duplicate_key'")
    )
    return failures.union(duplicates).selectExpr(
        f"'{spec.name}' AS table_name", f"{key} AS doc_key", "problem"
    )
