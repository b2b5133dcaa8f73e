-- Returns, moving averages and the rolling 52-week range.
SELECT ticker, trade_date, close, daily_return,
       if(count(*) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS average_50,
       if(count(*) OVER last_200 = 200, avg(close) OVER last_200, NULL) AS average_200,
       max(close) OVER last_year AS high_52w, min(close) OVER last_year AS low_52w
FROM daily_closes
WINDOW last_50 AS (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING),
       last_200 AS (PARTITION BY ticker ORDER BY trade_date ROWS 199 PRECEDING),
       last_year AS (PARTITION BY ticker ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING)
