-- The distinct payloads that are well-formed JSON objects.
SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS doc
FROM quote_payloads
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
