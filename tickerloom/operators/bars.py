"""Daily price bars: cleaning, deduplication and returns.

Downloads overlap, so the raw bars can be arbitrarily skewed by ticker. `daily_bars` aggregates them
by ticker and day, with partial aggregation before the shuffle. After that a ticker has at most one
row per calendar day, which bounds every window that is partitioned by ticker.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lag,
    reverse,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from tickerloom.execution import with_column_once
from tickerloom.functions.dates import parse_date_prefix
from tickerloom.functions.numbers import fits_bigint, is_positive
from tickerloom.operators.joins import lookup_join

PRICE_COLUMNS = ("open", "high", "low", "close")
TRADING_DAYS_PER_YEAR = 252

_BARS_PER_TASK = 250_000


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Range frames are in days."""
    return Window.partitionBy("ticker").orderBy(unix_date("trade_date"))


def usable_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Return bars with a valid exchange-local `trade_date` and volume, casting volume to bigint."""
    with_volume = bars.filter(fits_bigint(col("volume")))
    dated = with_column_once(with_volume, "trade_date", parse_date_prefix("bar_time"))
    return dated.filter("trade_date IS NOT NULL").selectExpr(
        *extra_columns,
        "fetch_id",
        "ticker",
        "fetched_at",
        "bar_time",
        "trade_date",
        *(f"{price}_price AS {price}" for price in PRICE_COLUMNS),
        "try_cast(volume AS bigint) AS volume",
    )


def rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the distinct bars that `usable_bars` drops, with `reject_reason` and `raw` values."""
    reason = (
        when(parse_date_prefix("bar_time").isNull(), "bad_date")
        .when(fits_bigint(col("volume")), None)
        .otherwise("bad_volume")
    )
    flagged = bars.withColumns({"reject_reason": reason, "raw": to_json(struct("*"))})
    return flagged.filter("reject_reason IS NOT NULL").dropDuplicates(
        ["fetch_id", "bar_time"]
    )


def filter_by_fetch_range(bars: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep bars between the minimum and maximum `fetch_id` of `fetches`.

    The bounds are pushed down to the Parquet scan, so a join with one day's fetches skips most
    older files.
    """
    min_id, max_id = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    return bars.filter(col("fetch_id").between(min_id, max_id))


def filter_by_fetch_ids(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep rows whose `fetch_id` occurs in `fetches`."""
    ids = fetches.select("fetch_id").distinct()
    return lookup_join(
        filter_by_fetch_range(rows, fetches), ids, "fetch_id", "left_semi"
    )


def in_trailing_year(day: str, as_of: str) -> Column:
    """Return true for dates in the twelve months ending on the date of `as_of`."""
    return expr(f"{day} > add_months(date({as_of}), -12) AND {day} <= date({as_of})")


def nest_history(bars: DataFrame) -> DataFrame:
    """Collect each fetch's distinct usable bars into a `price_history` array, oldest first.

    `collect_set` deduplicates redelivered bars within each task, before the shuffle.
    """
    bar = (
        f"struct(left(bar_time, 10) AS date, {', '.join(PRICE_COLUMNS)}, volume) AS bar"
    )
    history = f"sort_array(collect_set(struct(bar_time, {bar}))).bar AS price_history"
    return bars.groupBy("fetch_id").agg(expr(history))


def unnest_history(stocks: DataFrame) -> DataFrame:
    """Explode `price_history` into bars with a valid date, keeping the last bar for each date.

    Each history is stored in a single row, so it is deduplicated there without a shuffle.
    """
    histories = with_column_once(stocks, "dates", reverse(col("price_history.date")))
    last_per_date = "filter(reverse(price_history), (bar, n) -> array_position(dates, bar.date) = n + 1)"
    exploded = histories.selectExpr(
        "ticker",
        f"inline(if(array_distinct(dates) = dates, price_history, {last_per_date}))",
    )
    dated = with_column_once(
        exploded.filter("length(date) = 10"), "trade_date", parse_date_prefix("date")
    )
    return dated.filter("trade_date IS NOT NULL").select(
        "ticker", "trade_date", *PRICE_COLUMNS, "volume"
    )


def with_price_history(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the trailing year of bars from each quote's own fetch, or [] if there are none."""
    quote_bars = lookup_join(
        bars.drop("fetched_at"), quotes.select("fetch_id", "fetched_at"), "fetch_id"
    )
    recent = usable_bars(quote_bars).filter(
        in_trailing_year("trade_date", "fetched_at")
    )
    joined = quotes.drop("price_history").join(nest_history(recent), "fetch_id", "left")
    return joined.withColumn("price_history", expr("coalesce(price_history, array())"))


def daily_bars(
    bars: DataFrame, value_columns: Sequence[str] = (*PRICE_COLUMNS, "volume")
) -> DataFrame:
    """Deduplicate by ticker and day, keeping the last usable bar from the latest download."""
    latest = F.max(struct("fetched_at", "fetch_id", "bar_time", *value_columns))
    # The hash does not affect grouping. It gives the sort aggregate a leading key that rarely ties.
    return (
        usable_bars(bars)
        .groupBy(xxhash64("ticker", "trade_date"), "ticker", "trade_date")
        .agg(latest.alias("bar"))
        .select(
            "ticker",
            "trade_date",
            *(f"bar.{name}" for name in (*value_columns, "fetch_id")),
        )
    )


def select_valid_closes(bars: DataFrame) -> DataFrame:
    """Return the `close` and `volume` of daily bars whose close is finite and positive."""
    return daily_bars(bars, ["close", "volume"]).filter(is_positive("close"))


def partition_closes_by_ticker(bars: DataFrame) -> DataFrame:
    """Repartition the valid closes by ticker, with enough partitions to bound the rows per task.

    Spark would size the partitions by shuffle bytes, which are small for a close. But each window
    over the tickers adds columns, and each required sort order buffers a task's rows again.
    """
    parallelism = bars.sparkSession.sparkContext.defaultParallelism
    return select_valid_closes(bars).repartition(
        max(math.ceil(bars.count() / _BARS_PER_TASK), parallelism), "ticker"
    )


def with_daily_return(daily_closes: DataFrame) -> DataFrame:
    """Add the return since the ticker's previous close, however old; null for its first close."""
    previous_close = lag("close").over(ticker_date_window())
    return daily_closes.withColumn("daily_return", col("close") / previous_close - 1)


def returns(bars: DataFrame) -> DataFrame:
    """Compute `daily_return` per ticker and `trade_date`, dropping null returns."""
    return (
        with_daily_return(partition_closes_by_ticker(bars))
        .filter("daily_return IS NOT NULL")
        .select("ticker", "trade_date", "daily_return")
    )


def with_market_return(daily_returns: DataFrame) -> DataFrame:
    """Add `market_return`, the equal-weighted mean of all tickers' returns on the same date."""
    market = daily_returns.groupBy("trade_date").agg(
        avg("daily_return").alias("market_return")
    )
    # Safe to broadcast: one narrow row per calendar day, regardless of the number of tickers.
    return daily_returns.join(broadcast(market), "trade_date")
