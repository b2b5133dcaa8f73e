-- The filings table after the first offer of each unseen newest filing has been inserted.
SELECT * FROM stored_filings
UNION ALL BY NAME
SELECT r.* EXCLUDE (file_id, offer_order)
FROM filing_rows r
SEMI JOIN filing_primary_files USING (file_id)
ANTI JOIN stored_filings USING (accession_number)
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY offer_order) = 1
