-- What became of every downloaded filing.
WITH folders AS (
    SELECT run_day, ticker, filing_type, accession_number, count(*) AS files,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM located_files GROUP BY ALL
)
SELECT folders.*,
       CASE WHEN ticker NOT IN (SELECT ticker FROM watched_symbols) THEN 'unwatched'
            WHEN filing_type NOT IN ('10-K', '10-Q', '8-K') THEN 'other_form'
            WHEN recency_rank IS NULL THEN 'not_newest'
            WHEN file_id IS NULL THEN 'no_candidate'
            WHEN is_noise THEN 'noise' ELSE 'offered' END AS outcome
FROM folders
LEFT JOIN filings_latest_n USING (run_day, ticker, filing_type, accession_number)
LEFT JOIN filing_primary_files USING (run_day, ticker, filing_type, accession_number)
LEFT JOIN filing_plain_text USING (file_id)
