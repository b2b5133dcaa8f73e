-- Each valid payload with the last year of bars of its fetch.
WITH histories AS (
    SELECT fetch_id,
           list({date: bar_time[:10], open: open, high: high, low: low, close: close,
                 volume: volume} ORDER BY bar_time) AS price_history
    FROM price_bars_normalize JOIN quote_fundamentals q USING (fetch_id)
    WHERE trade_date > q.fetched_at::DATE - INTERVAL 12 MONTH AND trade_date <= q.fetched_at::DATE
    GROUP BY fetch_id
)
SELECT fetch_id, ticker, fetched_at, company_name, coalesce(price_history, []) AS price_history
FROM quote_fundamentals LEFT JOIN histories USING (fetch_id)
