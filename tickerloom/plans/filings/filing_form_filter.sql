-- The files of the watched tickers' wanted forms.
SELECT run_day, ticker, filing_type, accession_number, file_name, file_id, size_bytes
FROM located_files SEMI JOIN watched_symbols USING (ticker)
WHERE filing_type IN ('10-K', '10-Q', '8-K')
