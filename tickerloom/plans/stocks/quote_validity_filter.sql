-- The payloads that name a company.
SELECT * EXCLUDE (doc)
FROM payload_objects
WHERE list_has_any(json_keys(doc), ['symbol', 'shortName'])
