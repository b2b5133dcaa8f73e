-- The newest filing of each run, watched ticker and wanted form.
SELECT run_day, ticker, filing_type, accession_number, listing_seq, 1 AS recency_rank
FROM located_files SEMI JOIN filing_form_filter USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY run_day, ticker, filing_type ORDER BY listing_seq DESC, accession_number DESC) = 1
