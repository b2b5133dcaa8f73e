-- What each source would be offered and would save.
SELECT * EXCLUDE (table_rows) FROM multi_source_ingest
