-- What became of the entries of each run and feed.
SELECT run_day, feed_id,
       CASE WHEN feed_kind IS NULL THEN 'unknown_feed'
            WHEN entry_pos >= 50 THEN 'over_cap'
            WHEN url IS NULL THEN 'no_url'
            WHEN clean_title IS NULL THEN 'no_title'
            WHEN matched.fetch_id IS NULL THEN 'unmatched'
            WHEN url IN (SELECT url FROM stored_news) THEN 'already_stored'
            ELSE 'new' END AS outcome,
       count(*) AS entries, count(DISTINCT url) AS urls
FROM resolved_entries
LEFT JOIN feeds USING (feed_id)
LEFT JOIN (SELECT DISTINCT fetch_id, entry_pos FROM feeds_priority_union) matched
    USING (fetch_id, entry_pos)
GROUP BY run_day, feed_id, outcome
