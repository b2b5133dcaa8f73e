-- The keys of the three tables, by the source that fills each.
SELECT 'Stock' AS source, ticker AS doc_key FROM stored_stocks
UNION ALL SELECT 'RSS News', url FROM stored_news
UNION ALL SELECT 'SEC Filings', accession_number FROM stored_filings
