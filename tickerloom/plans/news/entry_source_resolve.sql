-- The outlet of each entry of a registered feed.
SELECT fetch_id, entry_pos, coalesce(nullif(source_title, ''), feed_name) AS source_name
FROM resolved_entries JOIN feeds USING (feed_id)
