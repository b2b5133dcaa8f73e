-- The largest candidate of every filing and run.
SELECT * FROM filing_candidate_filter
QUALIFY row_number() OVER (
    PARTITION BY run_day, ticker, filing_type, accession_number
    ORDER BY size_bytes DESC, file_name NOT LIKE '%.htm', file_name NOT LIKE '%.html',
             file_name, file_id) = 1
