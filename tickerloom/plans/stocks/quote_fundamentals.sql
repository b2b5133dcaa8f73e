-- The fundamentals of every valid payload.
SELECT * REPLACE (coalesce(company_name, ticker) AS company_name) FROM typed_quotes
