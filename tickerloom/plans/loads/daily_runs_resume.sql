-- The ledger of the daily runs.
SELECT source, fetched_at::DATE AS run_day, count(*) AS offered,
       count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'replace') AS replaced,
       count(*) FILTER (action = 'skip') AS skipped,
       (sum(inserted) OVER (PARTITION BY source ORDER BY run_day))::BIGINT
           + (SELECT count(*) FROM stored_keys k WHERE k.source = p.source) AS table_rows
FROM merge_preview p
GROUP BY source, run_day
