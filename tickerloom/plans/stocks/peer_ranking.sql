-- How many sector peers each stock beats on value, growth and quality.
WITH wins AS (
    SELECT ticker, sector, count(*) OVER (PARTITION BY sector) - 1 AS peers,
           rank() OVER (PARTITION BY sector ORDER BY trailing_pe DESC) - 1 AS value_wins,
           rank() OVER (PARTITION BY sector ORDER BY revenue_growth) - 1 AS growth_wins,
           rank() OVER (PARTITION BY sector ORDER BY return_on_equity) - 1 AS quality_wins
    FROM stored_stocks
    WHERE sector IS NOT NULL AND isfinite(trailing_pe) AND trailing_pe > 0
      AND isfinite(revenue_growth) AND isfinite(return_on_equity)
)
SELECT *, (value_wins + growth_wins + quality_wins) / nullif(3 * peers, 0) AS score,
       rank() OVER (PARTITION BY sector ORDER BY value_wins + growth_wins + quality_wins DESC)
           AS sector_rank
FROM wins
