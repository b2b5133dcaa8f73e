-- The market days between two successive trading dates of a ticker.
WITH steps AS (
    SELECT ticker, trade_date AS resumed,
           lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS paused
    FROM daily_bars_load
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM steps
JOIN (SELECT DISTINCT trade_date FROM daily_bars_load)
    ON paused < trade_date AND trade_date < resumed
GROUP BY ticker, resumed
