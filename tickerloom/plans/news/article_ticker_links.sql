-- Every link between an article and a watched ticker.
WITH links AS (
    SELECT url, ticker, fetched_at, true AS is_tag FROM watched_tags
    UNION ALL
    SELECT url, ticker, fetched_at, false FROM news_ticker_matches
)
SELECT url, ticker, bool_or(is_tag) AS in_store, count(*) FILTER (NOT is_tag) AS matched_runs,
       min(fetched_at) AS first_seen
FROM links
GROUP BY url, ticker
