-- The daily bars, divided by the splits after the last bar of their download.
WITH splits AS (
    SELECT ticker, trade_date AS split_day,
           last(stock_splits ORDER BY fetched_at, fetch_id, bar_time) AS ratio
    FROM dated_bars WHERE isfinite(stock_splits) AND stock_splits > 0 GROUP BY ALL
), downloads AS (
    SELECT fetch_id, ticker, max(max(trade_date)) OVER (PARTITION BY fetch_id) AS last_day
    FROM dated_bars GROUP BY fetch_id, ticker
), factors AS (
    SELECT fetch_id, d.ticker, coalesce(product(ratio), 1) AS split_factor
    FROM downloads d LEFT JOIN splits s ON s.ticker = d.ticker AND split_day > last_day
    GROUP BY ALL
)
SELECT ticker, trade_date, open / split_factor AS open, high / split_factor AS high,
       low / split_factor AS low, close / split_factor AS close, volume * split_factor AS volume,
       split_factor
FROM daily_bars_load JOIN factors USING (fetch_id, ticker)
