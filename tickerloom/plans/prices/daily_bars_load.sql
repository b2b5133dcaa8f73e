-- The latest usable bar of each ticker and day.
SELECT ticker, trade_date, open, high, low, close, volume, fetch_id
FROM price_bars_normalize
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, fetch_id DESC, bar_time DESC) = 1
