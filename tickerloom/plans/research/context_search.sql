-- Each stock's three best documents by BM25 for the default terms.
WITH texts AS (
    SELECT 'news' AS kind, url AS doc_key, list_distinct(tickers_mentioned) AS tickers,
           regexp_extract_all(concat_ws(' ', title, content), '[A-Za-z]+') AS words
    FROM stored_news
    UNION ALL
    SELECT 'filing', accession_number, [ticker], regexp_extract_all(content, '[A-Za-z]+')
    FROM stored_filings
), counts AS (
    SELECT kind, doc_key, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS n,
           (SELECT count(*) FROM texts) AS total, (SELECT avg(len(words)) FROM texts) AS mean_size
    FROM (SELECT kind, doc_key, len(words) AS size, lower(unnest(words)) AS word FROM texts)
    WHERE word IN ('supply', 'shortage', 'tariff', 'recall')
    GROUP BY kind, doc_key, size, word
), scores AS (
    SELECT kind, doc_key,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM counts GROUP BY kind, doc_key
)
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(score, 6) DESC, kind, doc_key))::INT
           AS hit_rank,
       kind, doc_key, score
FROM (SELECT kind, doc_key, unnest(tickers) AS ticker FROM texts)
JOIN scores USING (kind, doc_key)
SEMI JOIN stored_stocks USING (ticker)
QUALIFY hit_rank <= 3
