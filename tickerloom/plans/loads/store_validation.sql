-- Each stored row once per check that it fails.
WITH checked AS (
    SELECT 'stocks' AS table_name, ticker AS doc_key, unnest([
        if(ticker != upper(ticker), 'ticker_case', NULL),
        if(company_name = '', 'empty_name', NULL),
        if(current_price IS NULL OR current_price = 0, 'no_price', NULL),
        if(len(price_history) = 0, 'no_history', NULL)]) AS problem
    FROM stored_stocks
    UNION ALL
    SELECT 'news', url, unnest([
        if(title = '', 'empty_title', NULL),
        if(url = '', 'empty_url', NULL),
        if(published_at = '', 'empty_published', NULL),
        if(list_count(tickers_mentioned) = 0, 'no_tickers', NULL)])
    FROM stored_news
    UNION ALL
    SELECT 'filings', accession_number, unnest([
        if(filing_type NOT IN ('10-K', '10-Q', '8-K'), 'unknown_form', NULL),
        if(content = '', 'empty_content', NULL),
        if(filed_date = '', 'empty_filed_date', NULL)])
    FROM stored_filings
)
SELECT * FROM checked WHERE problem IS NOT NULL
