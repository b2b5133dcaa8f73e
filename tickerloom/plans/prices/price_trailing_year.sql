-- The usable bars of the twelve months up to their fetch.
SELECT * FROM price_bars_normalize
WHERE trade_date > fetched_at::DATE - INTERVAL 12 MONTH AND trade_date <= fetched_at::DATE
