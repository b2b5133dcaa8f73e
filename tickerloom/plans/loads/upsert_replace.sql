-- The latest quoted price of each ticker, else the stored one.
SELECT ticker, company_name, current_price, fetched_at
FROM stored_stocks ANTI JOIN quote_fundamentals USING (ticker)
UNION ALL
SELECT ticker, company_name, current_price, fetched_at
FROM quote_fundamentals
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
