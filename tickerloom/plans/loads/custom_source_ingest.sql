-- Each watched company's officers as last validly reported.
WITH listed AS (
    SELECT fetch_id, ticker, fetched_at,
           unnest(json_extract(text, '$[*]')) AS officer,
           generate_subscripts(json_extract(text, '$[*]'), 1) AS position
    FROM payload_members SEMI JOIN watched_symbols USING (ticker)
    WHERE json_key = 'companyOfficers' AND json_type = 'array'
)
SELECT ticker, officer ->> '$.name' AS officer_name, officer ->> '$.title' AS title,
       TRY_CAST(officer ->> '$.totalPay' AS DOUBLE) AS total_pay, fetched_at
FROM listed
WHERE json_type(officer, '$.name') = 'VARCHAR' AND (officer ->> '$.name') != ''
  AND coalesce(json_type(officer, '$.title'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(officer, '$.totalPay'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
QUALIFY row_number() OVER (
    PARTITION BY ticker, officer_name ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
