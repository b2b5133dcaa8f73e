-- The fields that are copied without a fallback.
SELECT * EXCLUDE (fetched_at, company_name, current_price) FROM quote_fundamentals
