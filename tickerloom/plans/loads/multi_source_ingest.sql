-- What each source is offered and saves, and its table's size afterwards.
SELECT source, (SELECT count(*) FROM watchlist) AS tickers_count, count(action) AS offered,
       count(*) FILTER (action != 'skip') AS total_saved,
       count(*) FILTER (action = 'insert')
           + (SELECT count(*) FROM stored_keys k WHERE k.source = sources.source) AS table_rows
FROM (VALUES ('Stock'), ('RSS News'), ('SEC Filings')) AS sources (source)
LEFT JOIN merge_preview USING (source)
GROUP BY sources.source
