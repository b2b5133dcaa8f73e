-- The resolved name and price of each watched payload.
SELECT fetch_id, ticker, company_name, current_price FROM watched_quotes
