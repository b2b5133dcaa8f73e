-- Every return beside the mean return of its date.
SELECT ticker, trade_date, daily_return,
       avg(daily_return) OVER (PARTITION BY trade_date) AS market_return
FROM daily_closes
WHERE daily_return IS NOT NULL
