-- Each document's source on one line.
SELECT file_id, trim(regexp_replace(raw_text, '[\s\x0b\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS text
FROM filing_decode
