"""Metrics for filing lag and text changes between consecutive reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, percentile, struct, when

from tickerloom.execution import with_column_once
from tickerloom.functions.dates import parse_compact_date
from tickerloom.functions.text import phrases
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators.ordered import with_previous_values
from tickerloom.operators.sectors import with_sector


def filing_text_changes(
    spark: SparkSession, data: LakeLike, phrase_length: int = 3
) -> DataFrame:
    """Count the phrases (word n-grams) each 10-K or 10-Q added and removed since the previous one.

    Most of a report is carried over, so a high `change_share` marks one worth reading. Reports are
    sorted without their text. Both texts are joined into one row before extracting phrases, so the
    phrase arrays, which are several times larger, are never shuffled.
    """
    reports = (
        Lake.open(spark, data)
        .filings()
        .filter(
            col("filing_type").isin("10-K", "10-Q")
            & parse_compact_date("filed_date").isNotNull()
        )
    )
    partition_cols = ["ticker", "filing_type"]
    order_cols = ["filed_date", "accession_number"]
    pairs = with_previous_values(
        reports.select(*partition_cols, *order_cols),
        partition_cols,
        order_cols,
        ["accession_number"],
    )
    pairs = pairs.selectExpr(
        "accession_number",
        *partition_cols,
        "previous.accession_number AS previous_accession",
    )
    new_texts = reports.selectExpr("accession_number", "content AS new_text")
    old_texts = reports.selectExpr(
        "accession_number AS previous_accession", "content AS old_text"
    )
    # Text compresses well, so without join hints Spark may underestimate its size and broadcast it.
    texts = new_texts.join(pairs.hint("shuffle_hash"), "accession_number")
    texts = texts.join(old_texts.hint("merge"), "previous_accession")
    phrase_arrays = struct(
        phrases("old_text", phrase_length).alias("old"),
        phrases("new_text", phrase_length).alias("new"),
    )
    counts = with_column_once(texts, "phrases", phrase_arrays).selectExpr(
        *pairs.columns,
        "bigint(size(phrases.old)) AS old",
        "bigint(size(phrases.new)) AS new",
        "bigint(size(array_intersect(phrases.old, phrases.new))) AS kept",
    )
    return counts.selectExpr(
        *pairs.columns,
        "new - kept AS added",
        "old - kept AS removed",
        "kept",
        "try_divide(old + new - 2 * kept, old + new - kept) AS change_share",
    )


def filing_lag_summary(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Summarize the days from period end to filing date, by sector and form.

    `dated` counts filings with valid dates and a non-negative lag; the lag statistics cover only
    those. Filings are pre-aggregated by lag to bound the memory needed for the median.
    """
    lake = Lake.open(spark, data)
    days = datediff(
        parse_compact_date("filed_date"), parse_compact_date("period_of_report")
    )
    lag = when(days >= 0, days).alias("lag")
    lag_counts = (
        lake.filings().groupBy("ticker", "filing_type", lag).agg(count("*").alias("n"))
    )
    return (
        with_sector(lag_counts, lake.stocks())
        .groupBy("sector", "filing_type")
        .agg(
            F.sum("n").alias("filings"),
            expr("sum(nvl2(lag, n, 0)) AS dated"),
            expr("try_divide(sum(lag * n), sum(nvl2(lag, n, 0))) AS mean_lag"),
            percentile("lag", 0.5, col("n")).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
