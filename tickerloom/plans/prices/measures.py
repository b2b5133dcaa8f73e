"""Trends, risk and liquidity from daily closes. Prices are not adjusted for splits or dividends."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    percentile_approx,
    product,
    regr_slope,
    stddev,
    trunc,
    try_sum,
    when,
)

from tickerloom.execution import materialize
from tickerloom.functions.numbers import is_positive
from tickerloom.lake import LakeLike, Lake
from tickerloom.operators import bars
from tickerloom.operators.correlation import find_correlated_pairs
from tickerloom.operators.rolling import with_moving_averages, with_trailing_range
from tickerloom.operators.sectors import with_sector

_DAYS_IN_52_WEEKS = 364


def price_indicators(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Compute daily returns, 50- and 200-day moving averages and the rolling 52-week range.

    Returns one row per ticker and day with a close. Each row uses only that day and earlier ones
    to avoid look-ahead bias in backtests. A moving average is null until its window is full.
    """
    closes = bars.partition_closes_by_ticker(Lake.open(spark, data).read("price_bars"))
    daily_returns = bars.with_daily_return(
        closes.select("ticker", "trade_date", "close")
    )
    with_averages = with_moving_averages(daily_returns, [50, 200])
    return with_trailing_range(with_averages, _DAYS_IN_52_WEEKS, "high_52w", "low_52w")


def price_monthly_bars(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Aggregate daily bars with positive OHLC prices into monthly bars with a volume-weighted close.

    `trading_days` shows which months are incomplete.
    """
    daily = bars.daily_bars(Lake.open(spark, data).read("price_bars"))
    for price_col in bars.PRICE_COLUMNS:
        daily = daily.filter(is_positive(price_col))
    return daily.groupBy("ticker", _month_start()).agg(
        min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "trade_date").alias("close"),
        try_sum("volume").alias("volume"),
        count("*").cast("int").alias("trading_days"),
        expr("try_divide(sum(close * volume), sum(double(volume))) AS weighted_close"),
    )


def risk_profile(
    spark: SparkSession, data: LakeLike, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's annualised volatility, maximum drawdown and beta.

    `market_beta` is measured against the equal-weighted mean return of all input tickers, and
    `reported_beta` is the provider's value. `max_drawdown` is the largest peak-to-trough decline,
    as a fraction. Tickers with fewer than `min_returns` returns are excluded.
    """
    lake = Lake.open(spark, data)
    drawdown = 1 - col("close") / F.max("close").over(bars.ticker_date_window())
    daily_returns = materialize(
        bars.with_daily_return(bars.partition_closes_by_ticker(lake.read("price_bars")))
        .select("ticker", "trade_date", "daily_return", drawdown.alias("drawdown"))
        .filter("daily_return IS NOT NULL")
    )
    has_market_variance = F.min("market_return") < F.max("market_return")
    slope = regr_slope("daily_return", "market_return")
    profiles = (
        bars.with_market_return(daily_returns)
        .groupBy("ticker")
        .agg(
            count("*").alias("return_days"),
            (stddev("daily_return") * math.sqrt(bars.TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
            when(has_market_variance, slope).alias("market_beta"),
        )
        .filter(col("return_days") >= min_returns)
    )
    reported_betas = lake.stocks().selectExpr("ticker", "beta AS reported_beta")
    return profiles.join(reported_betas, "ticker", "left")


def sector_daily_returns(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Build a daily base-100 index per sector, weighted by the stored market caps.

    The index helps separate stock-specific moves from sector moves. `stocks` counts the
    constituents that had a return that day.
    """
    lake = Lake.open(spark, data)
    weights = lake.stocks().filter(isnotnull("sector") & is_positive("market_cap"))
    sector_returns = (
        bars.returns(lake.read("price_bars"))
        .join(weights.select("ticker", "sector", "market_cap"), "ticker")
        .groupBy("sector", "trade_date")
        .agg(
            count("*").alias("stocks"),
            expr("sum(daily_return * market_cap) / sum(market_cap) AS sector_return"),
        )
    )
    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    return sector_returns.withColumn(
        "index_level", 100 * product(1 + col("sector_return")).over(sector_window)
    )


def approx_turnover_quantiles(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of daily traded value per sector and month.

    The rank error of each estimate is at most 0.1% of the group size.
    """
    lake = Lake.open(spark, data)
    return (
        with_sector(bars.select_valid_closes(lake.read("price_bars")), lake.stocks())
        .groupBy("sector", _month_start())
        .agg(
            count("*").alias("bars"),
            percentile_approx(expr("close * volume"), [0.5, 0.9, 0.99], 1000).alias(
                "q"
            ),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_correlated_pairs(
    spark: SparkSession,
    data: LakeLike,
    min_correlation: float = 0.8,
    min_common_days: int = 200,
) -> DataFrame:
    """Find ticker pairs with highly correlated daily returns using an approximate search.

    Such pairs indicate share classes, hedges or hidden portfolio concentration. A few pairs may be
    missed, but each one returned has its exact Pearson correlation over the days both traded.
    """
    returns = bars.returns(Lake.open(spark, data).read("price_bars"))
    return find_correlated_pairs(returns, min_correlation, min_common_days)


def _month_start() -> Column:
    return trunc("trade_date", "month").alias("month_start")
