-- The distinct entries with their URL, stripped title and date text, feed text and title words.
SELECT *, fetched_at::DATE AS run_day,
       coalesce(nullif(link, ''), nullif(guid, '')) AS url,
       nullif(regexp_replace(title,
           '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS clean_title,
       coalesce(
           regexp_replace(nullif(published, ''),
               '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'),
           replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')) AS published_at,
       coalesce(nullif(summary, ''), nullif(description, '')) AS feed_text,
       regexp_extract_all(coalesce(title, ''), '[A-Za-z]+') AS tokens
FROM (SELECT DISTINCT * FROM feed_entries)
