-- Monthly bars from the fully priced daily ones.
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
       arg_min(d.open, trade_date) AS open, max(d.high) AS high, min(d.low) AS low,
       arg_max(d.close, trade_date) AS close, TRY_CAST(sum(d.volume) AS BIGINT) AS volume,
       count(*)::INT AS trading_days,
       sum(d.close * d.volume) / nullif(sum(d.volume), 0) AS weighted_close
FROM daily_bars_load d
WHERE len([p FOR p IN [d.open, d.high, d.low, d.close] IF isfinite(p) AND p > 0]) = 4
GROUP BY ticker, month_start
