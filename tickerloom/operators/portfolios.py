"""Backtests of equal-weighted portfolios rebalanced at each month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    product,
    struct,
    trunc,
    when,
)

from tickerloom.execution import materialize
from tickerloom.operators.ordered import compute_value_ranks


def build_monthly_holdings(
    daily_prices: DataFrame, score: Column, portfolios: int
) -> DataFrame:
    """Assign each `ticker` to a `portfolio` per `hold_month` and compute its `holding_return`.

    `daily_prices` has one row per `ticker` and `trade_date` with a `close`. Tickers are ranked by
    month-end score (descending, ties broken by ticker) and split into `portfolios` equal-sized
    buckets for the next month. Tickers without a score are excluded, as is the final month. A
    ticker with no close in the holding month returns 0, avoiding look-ahead bias from delistings.

    Ranking uses range-partitioned blocks, so no single task processes all of a month's tickers.
    """
    if portfolios < 1:
        raise ValueError("There is at least one portfolio")
    last_row = max_by(struct("close", score.alias("score")), "trade_date").alias("end")
    month_ends = daily_prices.groupBy(
        "ticker", trunc("trade_date", "month").alias("month")
    ).agg(last_row)
    month_ends = materialize(
        month_ends.selectExpr(
            "ticker", "month", "add_months(month, 1) hold_month", "end"
        )
    )

    ticker_window = Window.partitionBy("ticker").orderBy("month")
    has_next_close = lead("month").over(ticker_window) == col("hold_month")
    forward_return = lead("end.close").over(ticker_window) / col("end.close") - 1
    sort_key = struct(
        (0 - col("end.score")).alias("shortfall"),
        "ticker",
        when(has_next_close, forward_return).otherwise(0.0).alias("holding_return"),
    )
    latest_month = month_ends.agg(F.max("month")).first()[0]
    eligible = month_ends.withColumn("place", sort_key).filter(
        col("month") < latest_month
    )
    ranks = compute_value_ranks(
        eligible.filter("end.score IS NOT NULL"), ["hold_month"], "place"
    )
    portfolio_sql = (
        f"int({portfolios:d} * below DIV (below + ties + above) + 1) AS portfolio"
    )
    return ranks.selectExpr(
        "hold_month", portfolio_sql, "place.ticker", "place.holding_return"
    )


def compute_performance(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's monthly size, turnover, return and cumulative growth.

    `holdings` is the output of `build_monthly_holdings`. `entered` counts the tickers the portfolio
    did not hold in the previous month. `benchmark_return` is the mean return of the holdings across
    all portfolios, and `growth` is the compounded value of one unit invested.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("hold_month")
    is_retained = (lag("portfolio").over(ticker_window) == col("portfolio")) & (
        lag("hold_month").over(ticker_window) == add_months("hold_month", -1)
    )
    totals = (
        holdings.withColumn("stayed", is_retained)
        .groupBy("hold_month", "portfolio")
        .agg(
            count("*").alias("stocks"),
            expr("count_if(stayed IS NOT TRUE) AS entered"),
            F.sum("holding_return").alias("total"),
        )
    )
    month_window = Window.partitionBy("hold_month")
    cumulative_window = Window.partitionBy("portfolio").orderBy("hold_month")
    mean_return = col("total") / col("stocks")
    metrics = {
        "portfolio_return": mean_return,
        "benchmark_return": F.sum("total").over(month_window)
        / F.sum("stocks").over(month_window),
        "growth": product(1 + mean_return).over(cumulative_window),
    }
    return totals.withColumns(metrics).drop("total")
