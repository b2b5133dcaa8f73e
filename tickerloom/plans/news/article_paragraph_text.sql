-- The paragraph text of each page. SQL keeps no stack of open elements and no table of named
-- entities, so this holds for pages whose paragraphs sit in block elements, hold only inline
-- ones and use the entities below.
WITH marked AS (
    SELECT url, request_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'g'),
        '(?i)<p(\s("[^"]*"|[^>"])*)?>', chr(1), 'g'),
        '(?i)</(p|article|aside|blockquote|body|div|footer|html|li|section|td)\s*>', chr(2), 'g'),
        '<[/!?]?[A-Za-z]("[^"]*"|[^>"])*>', '', 'g') AS text
    FROM article_pages_scan
), decoded AS (
    SELECT url, request_id,
           text.replace('&nbsp;', chr(160)).replace('&#160;', chr(160)).replace('&copy;', '©')
               .replace('&ldquo;', '“').replace('&#8221;', '”').replace('&quot;', '"')
               .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS text
    FROM marked
), stripped AS (
    SELECT url, request_id,
           [regexp_replace(p, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g')
            FOR p IN regexp_extract_all(text, '\x01([^\x01\x02]*)', 1)] AS paragraphs
    FROM decoded
)
SELECT url, request_id,
       nullif(array_to_string([p FOR p IN paragraphs IF p != ''], chr(10)), '') AS content
FROM stripped
