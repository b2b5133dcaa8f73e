-- The articles within three days of each filing.
SELECT accession_number, f.ticker, filed_on,
       count(*) FILTER (news_day < filed_on) AS articles_before,
       count(*) FILTER (news_day >= filed_on) AS articles_after,
       first(t.url ORDER BY published_ts, t.url) FILTER (news_day >= filed_on) AS first_url
FROM dated_filings f
LEFT JOIN article_tags t ON f.ticker = t.ticker AND news_day BETWEEN filed_on - 3 AND filed_on + 3
WHERE filed_on IS NOT NULL
GROUP BY accession_number, f.ticker, filed_on
