-- The URLs that each two feeds share.
WITH sightings AS (
    SELECT feed_id, url, min(fetched_at) AS seen, count(*) OVER (PARTITION BY feed_id) AS urls
    FROM resolved_entries WHERE url IS NOT NULL GROUP BY feed_id, url
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS shared_urls,
       count(*) / (a.urls + b.urls - count(*)) AS jaccard,
       count(*) FILTER (a.seen < b.seen) AS a_first, count(*) FILTER (b.seen < a.seen) AS b_first
FROM sightings a JOIN sightings b ON a.url = b.url AND a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.urls, b.urls
