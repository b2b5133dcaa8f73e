-- Each matched URL as the news row that its first offer makes.
SELECT m.url, m.title, published_at, source_name, coalesce(feed_text, p.content) AS content,
       tickers_mentioned, m.fetched_at
FROM first_matches m
JOIN ticker_extract USING (run_day, ticker, url)
LEFT JOIN article_paragraph_text p USING (url)
JOIN resolved_entries USING (fetch_id, entry_pos)
JOIN entry_source_resolve USING (fetch_id, entry_pos)
