-- Each document without its markup. SQL has no table of named entities, so this holds for
-- documents that use the entities below.
SELECT file_id,
       regexp_replace(raw_text,
           '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)'
           || '|<ix:hidden\b.*?(</ix:hidden\s*>|$)|<xbrli:xbrl\b.*?(</xbrli:xbrl\s*>|$)'
           || '|<[!?][^>]*>|</?[a-z](=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>', ' ', 'g')
           .replace('&nbsp;', chr(160)).replace('&#160;', chr(160)).replace('&copy;', '©')
           .replace('&ldquo;', '“').replace('&#8221;', '”').replace('&quot;', '"')
           .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS text
FROM filing_decode
