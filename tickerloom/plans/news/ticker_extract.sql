-- The tags of each match.
SELECT run_day, ticker, url, [ticker] || [s FOR s IN symbols IF s != ticker] AS tickers_mentioned
FROM news_ticker_matches JOIN headline_symbols USING (fetch_id, entry_pos)
