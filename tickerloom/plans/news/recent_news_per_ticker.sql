-- Each watched ticker's ten newest articles of the last 30 days.
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY published_ts DESC, url))::INT
           AS recency_rank,
       url, title, source_name, published_ts
FROM watched_tags
WHERE published_ts > (SELECT max(fetched_at) FROM stored_news) - INTERVAL 720 HOURS
  AND published_ts <= (SELECT max(fetched_at) FROM stored_news)
QUALIFY recency_rank <= 10
