-- The entries of the feeds requested for each ticker.
SELECT ticker, feed_url, fetch_id, entry_pos, url
FROM feeds_priority_union JOIN feed_request_plan USING (ticker, feed_id)
