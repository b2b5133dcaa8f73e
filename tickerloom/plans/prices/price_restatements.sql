-- The days with more than one close.
SELECT ticker, trade_date, count(DISTINCT close_price) AS versions,
       count(DISTINCT fetch_id) AS fetches,
       first(close_price ORDER BY fetched_at, fetch_id, bar_time) AS first_close,
       last(close_price ORDER BY fetched_at, fetch_id, bar_time) AS last_close,
       last_close / nullif(first_close, 0) AS ratio
FROM dated_bars
WHERE isfinite(close_price) AND trade_date IS NOT NULL
GROUP BY ticker, trade_date
HAVING versions > 1
