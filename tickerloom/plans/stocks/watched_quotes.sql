-- The fundamentals of the watched tickers, whose last fallback name is the watchlist's spelling.
SELECT q.* REPLACE (coalesce(company_name, spelling) AS company_name)
FROM typed_quotes q JOIN watched_symbols USING (ticker)
