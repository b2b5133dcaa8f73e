-- The groups of tickers connected by at least two shared articles.
WITH RECURSIVE reach (origin, ticker) AS (
    SELECT ticker, ticker FROM watched_symbols
    UNION
    SELECT origin, other FROM reach JOIN co_mention_arcs USING (ticker) WHERE articles >= 2
)
SELECT origin AS ticker, min(reach.ticker) AS group_id, count(*) AS group_size
FROM reach
GROUP BY origin
