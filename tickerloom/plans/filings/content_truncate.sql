-- The stored texts, held to the size limit.
SELECT accession_number,
       if(length(f.content) > 10000000,
          f.content[:10000000] || chr(10) || '...[TRUNCATED TO FIT DB LIMIT]...', f.content)
           AS content,
       length(f.content) > 10000000 AS truncated
FROM stored_filings f
