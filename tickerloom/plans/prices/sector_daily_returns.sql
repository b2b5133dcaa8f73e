-- A cap-weighted daily index per sector.
SELECT sector, trade_date, count(*) AS stocks,
       sum(daily_return * market_cap) / sum(market_cap) AS sector_return,
       100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY trade_date)
           AS index_level
FROM daily_returns JOIN stored_stocks USING (ticker)
WHERE sector IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
GROUP BY sector, trade_date
