-- The stored headline of each URL, else the first one landed.
SELECT url, title, fetched_at FROM stored_news
UNION ALL
SELECT url, clean_title, fetched_at
FROM resolved_entries ANTI JOIN stored_news USING (url)
WHERE url IS NOT NULL AND clean_title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id, entry_pos) = 1
