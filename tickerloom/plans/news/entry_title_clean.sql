-- The entries that have a title.
SELECT fetch_id, entry_pos, clean_title AS title
FROM resolved_entries
WHERE clean_title IS NOT NULL
