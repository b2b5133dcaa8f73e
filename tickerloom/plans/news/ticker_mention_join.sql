-- The entries of generic feeds that name each ticker.
SELECT ticker, fetch_id, entry_pos, url FROM feeds_priority_union WHERE feed_kind = 1
