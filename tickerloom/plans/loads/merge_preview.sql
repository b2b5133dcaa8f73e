-- Every offered document with what saving it does.
WITH offered AS (
    SELECT 'Stock' AS source, ticker AS doc_key, ticker, fetched_at,
           [epoch_us(fetched_at), fetch_id] AS tie_break
    FROM quote_fundamentals
    UNION ALL
    SELECT 'RSS News', url, ticker, fetched_at, [] FROM news_ticker_matches
    UNION ALL
    SELECT 'SEC Filings', accession_number, ticker, fetched_at,
           [list_position(['10-K', '10-Q', '8-K'], filing_type)]
    FROM filing_primary_files SEMI JOIN filing_noise_filter USING (file_id)
)
SELECT source, doc_key, ticker_ord, fetched_at,
       CASE WHEN s.doc_key IS NULL AND row_number() OVER saving = 1 THEN 'insert'
            WHEN source = 'Stock' THEN 'replace' ELSE 'skip' END AS action
FROM offered JOIN watchlist_scan USING (ticker) LEFT JOIN stored_keys s USING (source, doc_key)
WINDOW saving AS (PARTITION BY source, doc_key ORDER BY fetched_at::DATE, ticker_ord, tie_break)
