"""Backtests of stock selection based on reported fundamentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tickerloom.functions.numbers import is_finite, is_positive
from tickerloom.lake import LakeLike
from tickerloom.operators.portfolios import build_monthly_holdings, compute_performance
from tickerloom.plans.filings.financials import point_in_time_fundamentals


def portfolio_backtest(
    spark: SparkSession, data: LakeLike, portfolios: int = 5
) -> DataFrame:
    """Backtest monthly portfolios of stocks ranked by point-in-time return on equity (ROE).

    Portfolio 1 holds the stocks with the highest ROE. A stock is eligible while its point-in-time
    income is finite and its equity is positive. ROE is rounded to nine decimals so that
    floating-point error does not affect the ranking.
    """
    is_eligible = is_finite("annual_income") & is_positive("equity")
    score = when(is_eligible, F.round(try_divide("annual_income", "equity"), 9))
    return compute_performance(
        build_monthly_holdings(
            point_in_time_fundamentals(spark, data), score, portfolios
        )
    )
