"""Build clean price histories from overlapping downloads and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    left,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from tickerloom.execution import materialize, repartition_if_small
from tickerloom.functions.dates import parse_date_prefix
from tickerloom.functions.numbers import is_finite, is_positive
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import bars
from tickerloom.operators.joins import lookup_join
from tickerloom.schemas import DAILY_BARS, PRICE_ARCHIVE

_BAR_KEY = ("ticker", "trade_date")


def price_bars_normalize(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Return distinct valid bars with an exchange-local date and an integer volume."""
    return bars.usable_bars(Lake.open(spark, data).read("price_bars")).distinct()


def price_trailing_year(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Filter valid bars to the twelve months up to their fetch time."""
    valid_bars = price_bars_normalize(spark, data)
    return valid_bars.filter(bars.in_trailing_year("trade_date", "fetched_at"))


def price_history_nest(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Collect each fetch's trailing year of bars into one array, oldest first."""
    valid_bars = bars.usable_bars(Lake.open(spark, data).read("price_bars"))
    return bars.nest_history(
        valid_bars.filter(bars.in_trailing_year("trade_date", "fetched_at"))
    )


def daily_bars_load(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Write one clean bar per ticker and exchange-local day.

    Downloads overlap by about a year. The latest takes precedence because it has completed bars
    and restated prices. Bars without a valid date or a volume are dropped.
    """
    lake = Lake.open(spark, data)
    return lake.table(DAILY_BARS).overwrite(bars.daily_bars(lake.read("price_bars")))


def split_adjusted_bars(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Split-adjust each ticker's daily bars to its latest share basis.

    The provider adjusts each download for splits up to its last bar. Days present only in an older
    download are not adjusted for later splits and show a spurious price jump. `split_factor` is
    the product of those later split ratios.
    """
    raw_bars = Lake.open(spark, data).read("price_bars")
    dated_bars = raw_bars.withColumn("day", parse_date_prefix("bar_time"))
    splits = (
        dated_bars.filter(is_positive("stock_splits"))
        .groupBy("ticker", "day")
        .agg(
            expr(
                "max_by(stock_splits, struct(fetched_at, fetch_id, bar_time)) AS ratio"
            )
        )
        .groupBy("ticker")
        .agg(expr("sort_array(collect_list(struct(day, ratio))) AS splits"))
    )
    cutoff_dates = dated_bars.groupBy("fetch_id").agg(
        F.max("day").alias("restated_through")
    )
    daily = lookup_join(
        lookup_join(bars.daily_bars(raw_bars), cutoff_dates, "fetch_id"),
        splits,
        "ticker",
        "left",
    )
    unapplied_ratios_sql = (
        "coalesce(filter(splits, s -> s.day > restated_through).ratio, array())"
    )
    split_factor = expr(
        f"aggregate({unapplied_ratios_sql}, 1D, (product, ratio) -> product * ratio)"
    )
    return daily.withColumn("split_factor", split_factor).selectExpr(
        *_BAR_KEY,
        *(
            f"try_divide({price_col}, split_factor) AS {price_col}"
            for price_col in bars.PRICE_COLUMNS
        ),
        "volume * split_factor AS volume",
        "split_factor",
    )


def price_archive_merge(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Upsert incoming bars into a long-term archive, since a stock row retains only the last year.

    A new archive is seeded from the histories in the stocks table. Only incoming bars are written,
    regardless of archive size. `action` records the merge outcome for each row.
    """
    lake = Lake.open(spark, data)
    archive = lake.table(PRICE_ARCHIVE)
    if not archive.version.number:
        archive.overwrite(
            bars.unnest_history(repartition_if_small(lake.stocks(), "ticker"))
        )
    existing_bars = archive.read()
    archive.add(bars.daily_bars(lake.read("price_bars")))
    upserted_bars = archive.last_written()

    bar_sql = f"struct({', '.join(bars.PRICE_COLUMNS)}, volume)"
    return (
        existing_bars.selectExpr(*_BAR_KEY, f"{bar_sql} AS old")
        .join(
            upserted_bars.selectExpr(*_BAR_KEY, f"{bar_sql} AS new"),
            list(_BAR_KEY),
            "full",
        )
        .selectExpr(
            *_BAR_KEY,
            "coalesce(new, old) AS bar",
            "nvl2(new, nvl2(old, 'replaced', 'inserted'), 'kept') AS action",
        )
        .select(*_BAR_KEY, "bar.*", "action")
    )


def price_restatements(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Find the days whose close changed between downloads, such as after a split or dividend.

    `versions` counts the distinct closes. `ratio` is the latest close divided by the earliest, so
    it is 0.5 for a two-for-one split and near 1 for an incomplete bar.
    """
    priced_bars = (
        Lake.open(spark, data)
        .read("price_bars")
        .filter(is_finite("close_price"))
        .withColumn("day", left("bar_time", lit(10)))
    )
    # Few days are restated, so prefilter with a cheap aggregate before computing distinct counts.
    restated_days = materialize(
        priced_bars.groupBy("ticker", "day")
        .agg((F.min("close_price") < F.max("close_price")).alias("is_restated"))
        .filter("is_restated")
    )
    close_history = materialize(
        lookup_join(priced_bars, restated_days, ["ticker", "day"], "left_semi").select(
            "ticker",
            parse_date_prefix("day").alias("trade_date"),
            "close_price",
            struct("fetched_at", "fetch_id", "bar_time").alias("arrival"),
        )
    )
    fetch_counts = close_history.groupBy(*_BAR_KEY).agg(
        count_distinct("arrival.fetch_id").alias("fetches")
    )
    return (
        close_history.groupBy(*_BAR_KEY, "close_price")
        .agg(F.min("arrival").alias("first_seen"), F.max("arrival").alias("last_seen"))
        .groupBy(*_BAR_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("close_price", "first_seen").alias("first_close"),
            max_by("close_price", "last_seen").alias("last_close"),
        )
        .join(fetch_counts, list(_BAR_KEY))
        .select(*_BAR_KEY, "versions", "fetches", "first_close", "last_close")
        .withColumn("ratio", try_divide("last_close", "first_close"))
    )


def price_gaps(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Find ranges of trading days that are missing from each ticker's history.

    A trading day is a date on which at least one ticker trades.
    """
    valid_bars = bars.usable_bars(Lake.open(spark, data).read("price_bars"))
    ticker_dates = materialize(valid_bars.select(*_BAR_KEY).distinct())
    # One row per trading day regardless of the number of tickers, so it is safe to broadcast.
    calendar = (
        ticker_dates.agg(sort_array(collect_set("trade_date")).alias("days"))
        .selectExpr("days", "posexplode(days) AS (day_number, trade_date)")
        .selectExpr(
            "trade_date",
            "bigint(day_number) AS day_number",
            "get(days, day_number - 1) AS day_before",
            "get(days, day_number + 1) AS day_after",
        )
    )
    ticker_window = bars.ticker_date_window()
    return (
        ticker_dates.join(broadcast(calendar), "trade_date")
        .select(
            "ticker",
            lag("day_after").over(ticker_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_number") - lag("day_number").over(ticker_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )
