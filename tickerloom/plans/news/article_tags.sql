-- Each stored article once per distinct tag.
SELECT unnest(list_distinct(tickers_mentioned)) AS ticker, n.*, published_ts,
       published_ts::DATE AS news_day
FROM stored_news n JOIN news_published_parse USING (url)
