-- Size, valuation and analyst opinion at three levels.
WITH named AS (
    SELECT *, coalesce(sector, 'unknown') AS s, coalesce(industry, 'unknown') AS i
    FROM stored_stocks
)
SELECT CASE grouping(s, i) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
       coalesce(s, '') AS sector, coalesce(i, '') AS industry, count(*) AS stocks,
       sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap,
       median(trailing_pe) FILTER (isfinite(trailing_pe) AND trailing_pe > 0) AS median_pe,
       avg(profit_margins) FILTER (isfinite(profit_margins)) AS mean_margin,
       count(*) FILTER (recommendation IN ('buy', 'strong_buy')) / count(*) AS buy_share
FROM named
GROUP BY ROLLUP (s, i)
HAVING count(*) > 0
