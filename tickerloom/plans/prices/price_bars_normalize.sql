-- The distinct bars that have a date and a volume.
SELECT DISTINCT fetch_id, ticker, fetched_at, bar_time, trade_date, open_price AS open,
       high_price AS high, low_price AS low, close_price AS close,
       TRY_CAST(trunc(b.volume) AS BIGINT) AS volume
FROM dated_bars b
WHERE trade_date IS NOT NULL AND TRY_CAST(trunc(b.volume) AS BIGINT) IS NOT NULL
