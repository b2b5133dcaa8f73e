-- The pairs of watched tickers that share articles.
WITH counted AS (
    SELECT url, ticker, fetched_at, count(*) OVER (PARTITION BY ticker) AS total FROM watched_tags
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS articles,
       count(*) / (a.total + b.total - count(*)) AS jaccard, max(a.fetched_at) AS last_seen
FROM counted a JOIN counted b ON a.url = b.url AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.total, b.total
