-- The primary file of each newest filing.
SELECT run_day, ticker, filing_type, ticker_ord, accession_number, file_name, file_id,
       f.size_bytes, fetched_at
FROM filing_primary_file
SEMI JOIN filings_latest_n USING (run_day, ticker, filing_type, accession_number)
JOIN watched_symbols USING (ticker)
JOIN filing_files f USING (file_id)
