-- The documents that are larger than a stub.
SELECT run_day, ticker, filing_type, accession_number, file_name, file_id, size_bytes
FROM located_files
WHERE regexp_matches(file_name, '\.(htm|html|txt)$') AND size_bytes > 1000
