-- How often each key occurs with each type.
SELECT json_key, json_type, count(*) AS payloads, count(DISTINCT ticker) AS tickers,
       count(*) / (SELECT count(*) FROM payload_objects) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM payload_members
GROUP BY json_key, json_type
