"""Tests for the backtest against hand-computed results and a pure Python reference."""

import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.rows import frame, values
from tickerloom.operators.portfolios import build_monthly_holdings, compute_performance
from tickerloom.plans.filings.financials import point_in_time_fundamentals
from tickerloom.plans.research.backtests import portfolio_backtest


def reference_backtest(daily_rows):
    month_ends = defaultdict(dict)
    for row in sorted(daily_rows, key=lambda row: row.trade_date):
        month_ends[row.trade_date.replace(day=1)][row.ticker] = row
    holdings = defaultdict(set)
    growth = defaultdict(lambda: 1.0)
    for month in sorted(month_ends)[:-1]:
        next_month = (month + timedelta(31)).replace(day=1)
        non_null = (
            row
            for row in month_ends[month].values()
            if None not in (row.annual_income, row.equity)
        )
        eligible = [
            r
            for r in non_null
            if math.isfinite(r.annual_income) and 0 < r.equity < math.inf
        ]
        eligible.sort(
            key=lambda row: (-round(row.annual_income / row.equity, 9), row.ticker)
        )
        returns = {
            row.ticker: month_ends[next_month].get(row.ticker, row).close / row.close
            - 1
            for row in eligible
        }
        for rank, row in enumerate(eligible):
            holdings[next_month, 5 * rank // len(eligible) + 1].add(row.ticker)
        for quintile in range(1, 6):
            if tickers := holdings[next_month, quintile]:
                mean_return = fmean(map(returns.get, tickers))
                added_count = len(tickers - holdings[month, quintile])
                growth[quintile] *= 1 + mean_return
                benchmark_return = fmean(returns.values())
                yield next_month, quintile, len(
                    tickers
                ), added_count, mean_return, benchmark_return, growth[quintile]


def test_performance_matches_hand_computed_results(spark):
    prices = {
        # Only the last trading day of each month is used, and A wins the tie-break with B.
        "A": [
            (1, 2, 99.0, -5.0),
            (1, 30, 10.0, 1.0),
            (2, 27, 11.0, 0.0),
            (3, 3, 22.0, 9.0),
        ],
        "B": [(1, 15, 10.0, 1.0), (3, 3, 50.0, 9.0)],
        "C": [(1, 30, 10.0, 2.0), (2, 27, 13.0, 3.0), (3, 3, 6.5, 9.0)],
        "D": [(1, 30, 1.0, None), (2, 27, 9.0, None)],
    }
    input_rows = [
        (t, date(2025, m, d), *rest) for t in prices for m, d, *rest in prices[t]
    ]
    daily_df = frame(
        spark, input_rows, "ticker string, trade_date date, close double, merit double"
    )
    assert_rows_equal(
        values(
            compute_performance(
                build_monthly_holdings(daily_df, col("merit"), portfolios=2)
            )
        ),
        [
            (date(2025, 2, 1), 1, 2, 2, 0.2, 0.4 / 3, 1.2),
            (date(2025, 2, 1), 2, 1, 1, 0.0, 0.4 / 3, 1.0),
            (date(2025, 3, 1), 1, 1, 0, -0.5, 0.25, 0.6),
            (date(2025, 3, 1), 2, 1, 1, 1.0, 0.25, 2.0),
        ],
    )


def test_backtest_matches_reference_implementation(spark, sample):
    expected = list(
        reference_backtest(point_in_time_fundamentals(spark, sample).collect())
    )
    assert len(expected) > 40
    assert_rows_equal(values(portfolio_backtest(spark, sample)), expected)
