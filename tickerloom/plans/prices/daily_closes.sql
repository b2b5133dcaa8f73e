-- The finite, positive closes with their returns.
SELECT ticker, trade_date, close, volume,
       close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
FROM daily_bars_load
WHERE isfinite(close) AND close > 0
