-- Each ticker's distance to the nearest one with a fresh 8-K.
WITH RECURSIVE origins AS (
    SELECT ticker FROM stored_filings SEMI JOIN watched_symbols USING (ticker)
    WHERE filing_type = '8-K'
    QUALIFY fetched_at > max(fetched_at) OVER () - INTERVAL 168 HOURS
), reached (ticker, hops, nearest_origin) USING KEY (ticker) AS (
    SELECT DISTINCT ticker, 0, ticker FROM origins
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_origin)
    FROM reached JOIN co_mention_arcs USING (ticker)
    WHERE other NOT IN (SELECT ticker FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
