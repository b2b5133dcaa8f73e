"""Financial statements by reporting period and point-in-time fundamentals by trading day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, expr, struct, when

from tickerloom.execution import repartition_if_small, with_column_once
from tickerloom.functions.dates import parse_compact_date
from tickerloom.functions.numbers import is_positive
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import filing_text, filings
from tickerloom.operators.bars import ticker_date_window
from tickerloom.operators.xbrl import extract_xbrl_facts
from tickerloom.plans.prices.history import split_adjusted_bars
from tickerloom.schemas import TableSpec

FINANCIAL_STATEMENTS = TableSpec(
    "financial_statements",
    """
    ticker string NOT NULL, concept string NOT NULL, unit string NOT NULL,
    period_start date NOT NULL, period_end date NOT NULL, value double, accession_number string,
    filed_on date, first_reported double, filings bigint, restated boolean
    """,
    keys=("ticker", "concept", "unit", "period_start", "period_end"),
    mode="replace",
)

_REPORT_ORDER = ("listing_seq", "fetched_at", "file_id", "fact_pos")
_RESTATED = (
    "abs(value - first_reported) > 1e-9 * greatest(abs(value), abs(first_reported))"
)


def financial_statements_load(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Write each company's values per concept and period from its annual and quarterly reports.

    Reports repeat earlier periods. The latest value is kept, and `restated` flags whether it
    differs from `first_reported`. Segment-level facts are excluded.
    """
    lake = Lake.open(spark, data)
    keys = FINANCIAL_STATEMENTS.keys
    fact = struct(*_REPORT_ORDER, "value", "accession_number", "filed_on")
    statements = (
        _read_financial_facts(lake)
        .groupBy(*keys, "accession_number")
        .agg(F.min(fact).alias("first"), F.max(fact).alias("last"))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("n"),
        )
        .selectExpr(*keys, "last.*", "first.value AS first_reported", "n AS filings")
        .withColumn("restated", expr(_RESTATED))
    )
    return lake.table(FINANCIAL_STATEMENTS).overwrite(statements)


def point_in_time_fundamentals(
    spark: SparkSession,
    data: LakeLike,
    revenue: str = "fin:Revenues",
    income: str = "fin:NetIncome",
    equity: str = "fin:Equity",
) -> DataFrame:
    """Return the revenue, income and equity available as of each trading day, for backtests.

    A fact becomes available the day after it is filed. The latest available revision of the latest
    period is used. Revenue and income are annualized to 365 days. `revenue`, `income` and `equity`
    are XBRL concept names.

    Facts and closes are aggregated to one row per ticker and day, then facts are carried forward in
    date order. This bounds the window by the number of days and avoids a range join to all earlier
    reports.
    """
    lake = Lake.open(spark, data)
    concepts = {"revenue": revenue, "income": income, "equity": equity}
    fact = struct("period_end", "period_start", *_REPORT_ORDER, "value", "filed_on")
    fundamentals = _read_financial_facts(lake).filter(
        col("concept").isin(*concepts.values())
    )
    fundamentals = fundamentals.select(
        "ticker",
        date_add("filed_on", 1).alias("trade_date"),
        *(
            when(col("concept") == concepts[name], fact).alias(name)
            for name in concepts
        ),
    )
    closes = split_adjusted_bars(spark, lake).filter(is_positive("close"))
    daily_values = (
        fundamentals.unionByName(closes.select("ticker", "trade_date", "close"), True)
        .groupBy("ticker", "trade_date")
        .agg(*(F.max(name).alias(name) for name in ("close", *concepts)))
        .withColumns(
            {name: F.max(name).over(ticker_date_window()) for name in concepts}
        )
    )
    annualized_sql = "{0}.value * 365 / (datediff({0}.period_end, {0}.period_start) + 1) AS annual_{0}"
    latest_date_sql = "greatest(revenue.{0}, income.{0}, equity.{0}) AS {0}"
    return daily_values.dropna(subset="close").selectExpr(
        "ticker",
        "trade_date",
        "close",
        *map(annualized_sql.format, ("revenue", "income")),
        "equity.value AS equity",
        *map(latest_date_sql.format, ("period_end", "filed_on")),
    )


def _read_financial_facts(lake: Lake) -> DataFrame:
    """Read consolidated facts that have a unit and a period from annual and quarterly reports."""
    reports = filings.with_path_parts(
        lake.read("xbrl_files").filter(filings.is_document())
    )
    reports = repartition_if_small(
        reports.filter("filing_type IN ('10-K', '10-Q')"), "file_id"
    )
    filed_date = filing_text.header_fields(col("ticker"))["filed_date"]
    texts = with_column_once(
        filing_text.with_raw_text(reports), "filed_date", filed_date
    )
    filed_on = coalesce(
        parse_compact_date("filed_date"), col("fetched_at").cast("date")
    )
    return (
        extract_xbrl_facts(with_column_once(texts, "filed_on", filed_on))
        .withColumn("period_start", coalesce("period_start", "period_end"))
        .dropna(subset=["concept", "unit", "value"])
        .filter("NOT has_segment AND period_start <= period_end")
    )
