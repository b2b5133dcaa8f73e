-- What the three tables hold for each watched ticker.
WITH tagged AS (
    SELECT ticker, count(*) AS articles, max(fetched_at) AS last_article_at
    FROM article_tags GROUP BY ticker
), filed AS (
    SELECT ticker, count(*) AS filings, list(filing_type) AS forms
    FROM stored_filings GROUP BY ticker
)
SELECT ticker, listings, s.fetched_at AS stock_fetched_at, coalesce(articles, 0) AS articles,
       last_article_at, coalesce(filings, 0) AS filings,
       [f FOR f IN ['10-K', '10-Q', '8-K'] IF NOT list_contains(coalesce(forms, []), f)]
           AS missing_forms
FROM watched_symbols
LEFT JOIN stored_stocks s USING (ticker)
LEFT JOIN tagged USING (ticker)
LEFT JOIN filed USING (ticker)
