-- The first offer of every wanted filing, newest or not.
SELECT * EXCLUDE (file_id, offer_order)
FROM filing_rows
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY offer_order) = 1
