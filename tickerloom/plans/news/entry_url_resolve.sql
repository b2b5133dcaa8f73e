-- The entries that have a URL.
SELECT fetch_id, entry_pos, url FROM resolved_entries WHERE url IS NOT NULL
