-- Each watched ticker's latest fundamentals.
SELECT * FROM watched_quotes
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
