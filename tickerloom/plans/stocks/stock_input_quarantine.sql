-- The distinct payloads and bars that break the schema, with the first reason that applies.
SELECT DISTINCT 'payload' AS kind, fetch_id, '' AS bar_time, ticker,
       CASE WHEN fetch_id NOT IN (SELECT fetch_id FROM payload_objects) THEN 'unreadable'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM quote_validity_filter) THEN 'no_identity'
            ELSE 'bad_type' END AS reason
FROM quote_payloads ANTI JOIN quote_fundamentals USING (fetch_id)
UNION ALL
SELECT DISTINCT 'bar', fetch_id, bar_time, ticker, if(trade_date IS NULL, 'bad_date', 'bad_volume')
FROM dated_bars ANTI JOIN price_bars_normalize USING (fetch_id, bar_time)
