-- Articles per ticker and day against the 28 days before.
SELECT ticker, news_day, count(*) AS articles, count(DISTINCT source_name) AS outlets,
       coalesce(sum(count(*)) OVER (
           PARTITION BY ticker ORDER BY news_day
           RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT
           AS prior_articles,
       articles >= 3 AND 28 * articles > 3 * prior_articles AS is_spike
FROM watched_tags
GROUP BY ticker, news_day
