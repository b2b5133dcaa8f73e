-- The first 50 entries of each response.
SELECT DISTINCT * FROM feed_entries WHERE entry_pos < 50
