"""Volatility and factor models of daily returns."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lag,
    lit,
    log,
    min_by,
    size,
    sqrt,
    stddev,
    struct,
)

from tickerloom.execution import materialize
from tickerloom.functions.numbers import finite_or_null
from tickerloom.lake import LakeLike, Lake
from tickerloom.learning.supervised import with_linear_estimate
from tickerloom.learning.unsupervised import compute_truncated_svd
from tickerloom.operators import bars
from tickerloom.store.table import empty_dataframe

_PERIOD_DAYS = 20
_MIN_HISTORY = 60
_MIN_DAYS_IN_PERIOD = 15
# Added before the log transform to avoid log(0) when a price is constant.
_VOLATILITY_FLOOR = 1e-4

_FACTOR_COLUMNS = "factor int, trade_date date, weight double, explained_share double"


def volatility_forecast(spark: SparkSession, data: LakeLike) -> DataFrame:
    """Forecast each ticker's volatility over the latest 20 trading days from its prior history.

    The model is trained on earlier 20-day periods, regressing each period's volatility on the
    recent and long-run volatility at the start of that period.
    """
    returns = materialize(bars.returns(Lake.open(spark, data).read("price_bars")))
    period_starts = _collect_trading_days(returns)[::-1][
        _PERIOD_DAYS - 1 :: _PERIOD_DAYS
    ]
    later_starts = F.filter(
        lit(period_starts).cast("array<date>"), lambda day: day > returns.trade_date
    )

    ticker_window = bars.ticker_date_window()
    rolling_window = ticker_window.rowsBetween(-_PERIOD_DAYS, -1)
    expanding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_stats = struct(
        count("*").over(expanding_window).alias("history"),
        stddev("daily_return").over(rolling_window).alias("past_volatility"),
        # Average square roots so an unadjusted stock split does not dominate the long-run estimate.
        (avg(sqrt(F.abs("daily_return"))).over(expanding_window) ** 2).alias(
            "usual_move"
        ),
    )
    periods = (
        returns.withColumns({"known": prior_stats, "period": size(later_starts)})
        .filter(col("period") < len(period_starts))
        .groupBy("ticker", "period")
        .agg(
            min_by("known", "trade_date").alias("known"),
            stddev("daily_return").alias("actual_volatility"),
            count("*").alias("days"),
        )
        .filter(f"known.history >= {_MIN_HISTORY} AND days >= {_MIN_DAYS_IN_PERIOD}")
        .withColumn("split", expr("if(period = 0, 'test', 'train')"))
        .select("ticker", "known.*", "actual_volatility", "split")
    )
    log_recent, log_long_run, log_actual = (
        log(coalesce(finite_or_null(name), lit(0.0)) + _VOLATILITY_FLOOR)
        for name in ("past_volatility", "usual_move", "actual_volatility")
    )
    predictions = with_linear_estimate(
        materialize(periods), [log_recent, log_long_run], log_actual, "estimate"
    )
    forecast = greatest(
        exp(coalesce("estimate", log_recent)) - _VOLATILITY_FLOOR, lit(0.0)
    )
    return predictions.filter("split = 'test'").select(
        "ticker", "past_volatility", "actual_volatility", forecast.alias("forecast")
    )


def return_factors(spark: SparkSession, data: LakeLike, factors: int = 3) -> DataFrame:
    """Extract the common factors that best explain daily returns across all tickers.

    The factors are the leading right singular vectors of the ticker-by-date return matrix, with
    missing returns set to 0. The result has one row per factor and date, regardless of the number
    of tickers.
    """
    returns = materialize(bars.returns(Lake.open(spark, data).read("price_bars")))
    days = _collect_trading_days(returns)
    if not days:
        return empty_dataframe(spark, _FACTOR_COLUMNS)

    calendar = pa.table({"place": range(len(days)), "trade_date": days})
    matrix = _build_dense_return_rows(
        returns, spark.createDataFrame(calendar, "place int, trade_date date")
    )
    padded = matrix.selectExpr(
        f"concat(cells, array_repeat(0D, {len(days)} - size(cells))) cells"
    )
    explained_sum_sq, components = compute_truncated_svd(padded, len(days), factors)
    (total_sum_sq,) = returns.selectExpr("sum(daily_return * daily_return)").first()
    weights = {
        "factor": np.repeat(np.arange(1, len(components) + 1), len(days)),
        "trade_date": days * len(components),
        "weight": components.ravel(),
        "explained_share": np.repeat(explained_sum_sq / (total_sum_sq or 1), len(days)),
    }
    return spark.createDataFrame(pa.table(weights), _FACTOR_COLUMNS)


def _build_dense_return_rows(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a zero-filled `cells` array of returns by trading day, up to each ticker's last one."""
    gap_days = col("place") - lag("place", 1, -1).over(bars.ticker_date_window()) - 1
    padded_return = array_append(array_repeat(lit(0.0), gap_days), col("daily_return"))
    # The calendar is safe to broadcast: it has one row per day, regardless of the ticker count.
    return (
        returns.join(broadcast(calendar), "trade_date")
        .withColumn("cells", padded_return)
        .groupBy("ticker")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(place, cells))).cells) AS cells"
            )
        )
    )


def _collect_trading_days(returns: DataFrame) -> list[date]:
    """Collect the distinct trade dates in ascending order. The calendar bounds the result size."""
    return sorted(
        row.trade_date for row in returns.select("trade_date").distinct().collect()
    )
