-- Each article's publication time in UTC.
WITH parts AS (
    SELECT url, fetched_at,
           regexp_extract(published_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|([+-])(\d\d):([0-5]\d))?$', ['local', 'sign', 'hours', 'minutes']) AS iso,
           regexp_extract(published_at,
               '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), '
               || '(\d\d? [A-Z][a-z]{2} \d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) '
               || '(?:GMT|([+-])(\d\d)([0-5]\d))$', ['local', 'sign', 'hours', 'minutes']) AS rfc
    FROM stored_news
), matched AS (
    SELECT url, fetched_at, if(iso.local != '', 'iso', 'rfc822') AS form,
           if(iso.local != '', iso, rfc) AS part,
           coalesce(TRY_CAST(iso.local AS TIMESTAMP), try_strptime(rfc.local, '%d %b %Y %H:%M:%S'))
               AS local_ts
    FROM parts
), timed AS (
    SELECT url, fetched_at, form,
           coalesce(TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT), 0) AS shift,
           if(shift <= 18 * 60 AND year(local_ts) > 0,
              local_ts - to_minutes(if(part.sign = '-', -shift, shift)), NULL) AS stated
    FROM matched
)
SELECT url, if(stated IS NULL, 'unknown', form) AS date_form,
       coalesce(stated, fetched_at) AS published_ts,
       (epoch_us(fetched_at) - epoch_us(stated)) // 1000000 AS lag_seconds
FROM timed
