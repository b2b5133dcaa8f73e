-- Every watchlist row with its upper-cased ticker.
SELECT ticker_ord, ticker_raw, upper(ticker_raw) AS ticker
FROM watchlist
