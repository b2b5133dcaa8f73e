-- Each fetch's last year of bars as one array.
SELECT fetch_id,
       list({date: bar_time[:10], open: open, high: high, low: low, close: close, volume: volume}
            ORDER BY bar_time) AS price_history
FROM price_trailing_year
GROUP BY fetch_id
