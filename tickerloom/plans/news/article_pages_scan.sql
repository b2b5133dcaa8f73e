-- The first successful request for each URL.
SELECT * FROM article_pages
WHERE http_status < 400 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, request_id) = 1
