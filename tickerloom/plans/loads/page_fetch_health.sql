-- How the page requests of each run and host ended.
SELECT fetched_at::DATE AS run_day, lower(regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1)) AS host,
       count(*) AS requests, count(*) FILTER (http_status // 100 = 4) AS refused,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) - count(http_status) AS timeouts,
       count(*) FILTER (http_status < 400) / count(*) AS success_rate
FROM article_pages
GROUP BY run_day, host
