-- The first entry of each ticker and URL.
SELECT * FROM news_ticker_matches
QUALIFY run_day = min(run_day) OVER (PARTITION BY ticker, url)
