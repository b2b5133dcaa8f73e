-- Every delivered URL, when it first came and whether the news table lacks it.
SELECT url, min(fetched_at) AS first_seen, url NOT IN (SELECT url FROM stored_news) AS is_new
FROM resolved_entries
WHERE url IS NOT NULL
GROUP BY url
