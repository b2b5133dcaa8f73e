-- Each entry's date text.
SELECT fetch_id, entry_pos, published_at FROM resolved_entries
