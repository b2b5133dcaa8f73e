-- The news table with missing text filled from pages.
SELECT n.* REPLACE (coalesce(nullif(n.content, ''), p.content, n.content) AS content),
       coalesce(n.content, '') = '' AND p.content IS NOT NULL AS repaired
FROM stored_news n LEFT JOIN article_paragraph_text p USING (url)
