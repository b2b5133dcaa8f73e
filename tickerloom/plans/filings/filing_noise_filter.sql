-- The documents that hold more than figures.
SELECT file_id, file_path
FROM filing_plain_text JOIN filing_files USING (file_id)
WHERE NOT is_noise
