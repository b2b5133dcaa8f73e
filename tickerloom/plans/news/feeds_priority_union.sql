-- Each usable entry once per watched ticker that it concerns.
WITH usable AS (
    SELECT * FROM resolved_entries JOIN feeds USING (feed_id)
    WHERE entry_pos < 50 AND url IS NOT NULL AND clean_title IS NOT NULL
), candidates AS (
    SELECT feed_ticker AS ticker, * FROM usable WHERE feed_kind = 0
    UNION ALL
    SELECT unnest(tokens), * FROM usable WHERE feed_kind = 1
)
SELECT DISTINCT ticker, url, feed_kind, feed_id, fetched_at, fetch_id, entry_pos
FROM candidates SEMI JOIN watched_symbols USING (ticker)
