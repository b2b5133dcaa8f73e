-- The pairs of co-mentioned tickers in both directions.
SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other, articles
FROM ticker_co_mentions
