-- The tags that are not on the watchlist.
SELECT ticker AS tag, count(*) AS articles,
       count(*) FILTER (tickers_mentioned[1] = ticker) AS as_primary,
       count(DISTINCT source_name) AS outlets, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, ticker IN (SELECT ticker FROM stored_stocks) AS has_stock
FROM article_tags ANTI JOIN watched_symbols USING (ticker)
GROUP BY ticker
