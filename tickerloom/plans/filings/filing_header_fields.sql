-- Each document's header fields.
SELECT file_id,
       coalesce(nullif(regexp_replace(
           regexp_extract(raw_text,
               '(?i)COMPANY-CONFORMED-NAME[:>\s\x0b\x1c-\x1f\x85\pZ]+([^\n<]+)', 1),
           '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'), ''),
           split_part(file_path, '/', 1)) AS company_name,
       regexp_extract(raw_text, '(?i)FILED-AS-OF-DATE[:>\s\x0b\x1c-\x1f\x85\pZ]+(\p{Nd}{8})', 1)
           AS filed_date,
       regexp_extract(raw_text, '(?i)PERIOD-OF-REPORT[:>\s\x0b\x1c-\x1f\x85\pZ]+(\p{Nd}{8})', 1)
           AS period_of_report
FROM filing_decode JOIN filing_files USING (file_id)
