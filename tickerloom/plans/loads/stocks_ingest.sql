-- The stocks table after each watched ticker's latest valid payload has replaced its row.
SELECT * FROM stored_stocks ANTI JOIN latest_quotes USING (ticker)
UNION ALL BY NAME
SELECT q.* EXCLUDE (fetch_id), h.price_history, 'yfinance' AS source
FROM latest_quotes q JOIN stock_history_join h USING (fetch_id)
