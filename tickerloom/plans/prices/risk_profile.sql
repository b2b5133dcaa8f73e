-- Volatility, worst drawdown and beta of the tickers with at least 20 returns.
WITH falls AS (
    SELECT ticker, trade_date,
           1 - close / max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS drawdown
    FROM daily_closes
)
SELECT ticker, count(*) AS return_days, stddev_samp(daily_return) * sqrt(252) AS volatility,
       max(drawdown) AS max_drawdown,
       if(min(market_return) < max(market_return), regr_slope(daily_return, market_return), NULL)
           AS market_beta,
       any_value(beta) AS reported_beta
FROM daily_returns JOIN falls USING (ticker, trade_date) LEFT JOIN stored_stocks USING (ticker)
GROUP BY ticker
HAVING count(*) >= 20
