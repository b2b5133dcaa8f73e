-- The address of each ticker-specific feed for each symbol.
WITH requests AS (
    SELECT ticker, ticker_ord, unnest((SELECT list(feeds) FROM feeds WHERE feed_kind = 0)) AS feed
    FROM watched_symbols
)
SELECT ticker, feed.feed_id, ticker_ord, feed.feed_name,
       replace(feed.url_template, '{ticker}', ticker) AS feed_url
FROM requests
