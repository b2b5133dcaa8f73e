-- Every page request without its body.
SELECT url, fetched_at, http_status FROM article_pages
