-- The match that offers each URL first.
SELECT * FROM news_ticker_matches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_day, ticker_ord) = 1
