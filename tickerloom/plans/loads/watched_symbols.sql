-- One row per watched symbol.
SELECT ticker, min(ticker_ord) AS ticker_ord, count(*) AS listings,
       arg_max(ticker_raw, ticker_ord) AS spelling
FROM watchlist_scan
WHERE ticker IS NOT NULL
GROUP BY ticker
