-- The URLs that are connected through shared guids.
WITH RECURSIVE sightings AS (
    SELECT url, nullif(guid, '') AS guid, min((fetched_at, fetch_id, entry_pos)) AS arrival
    FROM resolved_entries WHERE url IS NOT NULL GROUP BY ALL
), reach (url, other) AS (
    SELECT url, url FROM sightings
    UNION
    SELECT reach.url, b.url
    FROM reach JOIN sightings a ON a.url = other JOIN sightings b ON a.guid = b.guid
)
SELECT reach.url, first(other ORDER BY arrival) AS canonical_url, count(DISTINCT other) AS urls
FROM reach JOIN sightings ON sightings.url = other
GROUP BY reach.url
