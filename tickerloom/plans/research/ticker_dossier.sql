-- One briefing row per stock.
WITH stories AS (
    SELECT ticker, count(*) AS articles,
           list(title ORDER BY published_ts DESC, url)[:5] AS headlines,
           list(url ORDER BY published_ts DESC, url)[:5] AS news_urls
    FROM article_tags GROUP BY ticker
), newest AS (
    SELECT ticker, filing_type,
           last(accession_number ORDER BY filed_date, fetched_at, accession_number) AS accession
    FROM stored_filings GROUP BY ticker, filing_type
), reports AS (
    SELECT ticker, map_from_entries(list((filing_type, accession))) AS latest
    FROM newest GROUP BY ticker
)
SELECT ticker, company_name, sector, current_price, trailing_pe, recommendation,
       if(isfinite(target_mean_price) AND target_mean_price > 0
              AND isfinite(current_price) AND current_price > 0,
          target_mean_price / current_price - 1, NULL) AS upside,
       coalesce(articles, 0) AS articles, coalesce(headlines, []) AS headlines,
       coalesce(news_urls, []) AS news_urls, latest['10-K'] AS latest_annual,
       latest['10-Q'] AS latest_quarterly, latest['8-K'] AS latest_current
FROM stored_stocks LEFT JOIN stories USING (ticker) LEFT JOIN reports USING (ticker)
