-- The new articles without text that have no page yet.
SELECT m.url, ticker, m.fetched_at AS seen_at, count(request_id) AS attempts,
       last(http_status ORDER BY p.fetched_at, request_id) AS last_status,
       max(p.fetched_at) AS last_tried_at
FROM first_matches m
ANTI JOIN stored_news USING (url)
ANTI JOIN article_pages_scan USING (url)
LEFT JOIN article_pages p USING (url)
JOIN resolved_entries USING (fetch_id, entry_pos)
WHERE feed_text IS NULL
GROUP BY m.url, ticker, m.fetched_at
