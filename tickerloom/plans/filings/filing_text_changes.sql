-- The three-word phrases that each report adds to and removes from the one before.
WITH worded AS (
    SELECT *, [lower(w) FOR w IN regexp_extract_all(content, '[A-Za-z]+')] AS words
    FROM dated_filings WHERE filing_type IN ('10-K', '10-Q') AND filed_on IS NOT NULL
), phrased AS (
    SELECT accession_number, ticker, filing_type, filed_date,
           list_distinct([t[1] || ' ' || t[2] || ' ' || t[3]
                          FOR t IN list_zip(words, words[2:], words[3:])]) AS phrases
    FROM worded
), paired AS (
    SELECT *, lag(accession_number) OVER series AS previous_accession,
           lag(phrases) OVER series AS earlier, len(list_intersect(phrases, earlier)) AS kept
    FROM phrased
    WINDOW series AS (PARTITION BY ticker, filing_type ORDER BY filed_date, accession_number)
)
SELECT accession_number, ticker, filing_type, previous_accession, len(phrases) - kept AS added,
       len(earlier) - kept AS removed, kept,
       (added + removed) / nullif(added + removed + kept, 0) AS change_share
FROM paired
WHERE previous_accession IS NOT NULL
