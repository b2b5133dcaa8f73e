-- Every bar with a dividend or split, once per watchlist row of its ticker.
SELECT ticker, bar_time, dividends, stock_splits, fetch_id, fetched_at
FROM price_bars JOIN watchlist_scan USING (ticker)
WHERE (isfinite(dividends) AND dividends > 0) OR (isfinite(stock_splits) AND stock_splits > 0)
