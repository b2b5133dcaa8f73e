-- The files that lie at ticker/form/accession number/name.
SELECT * EXCLUDE (file_bytes), fetched_at::DATE AS run_day,
       split_part(file_path, '/', 1) AS ticker, split_part(file_path, '/', 2) AS filing_type,
       split_part(file_path, '/', 3) AS accession_number, split_part(file_path, '/', 4) AS file_name
FROM filing_files
WHERE regexp_full_match(file_path, '[^/]+/[^/]+/[^/]+/[^/]+')
