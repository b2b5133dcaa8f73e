-- One row per payload and top-level key, with the type and text of the key's last value.
SELECT fetch_id, ticker, fetched_at, m.key AS json_key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       m.value ->> '$' AS text
FROM payload_objects, json_each(doc) m
QUALIFY row_number() OVER (PARTITION BY fetch_id, m.key ORDER BY m.id DESC) = 1
