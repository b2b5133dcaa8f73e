-- Every change of a URL's title.
WITH steps AS (
    SELECT url, lag(clean_title) OVER arrival AS old_title, clean_title AS new_title,
           fetched_at, row_number() OVER arrival AS place
    FROM resolved_entries
    WHERE url IS NOT NULL AND clean_title IS NOT NULL
    WINDOW arrival AS (PARTITION BY url ORDER BY fetched_at, fetch_id, entry_pos)
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY place))::INT AS revision,
       old_title, new_title, fetched_at AS changed_at
FROM steps
WHERE old_title != new_title
