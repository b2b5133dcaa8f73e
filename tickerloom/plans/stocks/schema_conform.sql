-- Each watched payload with its defaults or the reason to reject it.
SELECT DISTINCT fetch_id, p.ticker, p.fetched_at, company_name, 'yfinance' AS source,
       reason AS reject_reason
FROM quote_payloads p
SEMI JOIN watched_symbols USING (ticker)
LEFT JOIN watched_quotes USING (fetch_id)
LEFT JOIN (SELECT * FROM stock_input_quarantine WHERE kind = 'payload') USING (fetch_id)
