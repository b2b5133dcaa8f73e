-- The first entry of each run, ticker and URL.
SELECT run_day, ticker, e.url, ticker_ord, e.feed_id, fetch_id, entry_pos, clean_title AS title,
       e.fetched_at
FROM feeds_priority_union
JOIN watched_symbols USING (ticker)
JOIN resolved_entries e USING (fetch_id, entry_pos)
QUALIFY row_number() OVER (
    PARTITION BY run_day, ticker, e.url
    ORDER BY feed_kind, e.feed_id, e.fetched_at, fetch_id, entry_pos) = 1
