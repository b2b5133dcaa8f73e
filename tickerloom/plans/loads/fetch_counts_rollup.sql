-- Documents per ticker and feed or form, with a total per ticker and source.
WITH channels AS (
    SELECT DISTINCT 'RSS News' AS source, feed_name AS channel FROM feeds
    UNION ALL SELECT 'SEC Filings', unnest(['10-K', '10-Q', '8-K'])
), found AS (
    SELECT ticker, 'RSS News' AS source, feed_name AS channel
    FROM news_ticker_matches JOIN feeds USING (feed_id)
    UNION ALL
    SELECT ticker, 'SEC Filings', filing_type
    FROM filing_primary_files SEMI JOIN filing_noise_filter USING (file_id)
), grid AS (
    SELECT ticker, unnest((SELECT list(channels) FROM channels), recursive := true)
    FROM watched_symbols
)
SELECT ticker, source, grouping(channel) = 1 AS is_total, coalesce(channel, '') AS channel,
       count(found.ticker) AS documents
FROM grid LEFT JOIN found USING (ticker, source, channel)
GROUP BY ticker, source, ROLLUP (channel)
