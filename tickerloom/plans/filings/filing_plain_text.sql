-- Each document's plain text.
WITH collapsed AS (
    SELECT file_id, trim(regexp_replace(text, '[\s\x0b\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS text
    FROM filing_markup_strip
)
SELECT file_id,
       if(length(text) > 10000000,
          text[:10000000] || chr(10) || '...[TRUNCATED TO FIT DB LIMIT]...', text) AS content,
       regexp_full_match(text, '[\p{Nd} .,$%()-]*') AS is_noise,
       length(text) > 10000000 AS truncated
FROM collapsed
