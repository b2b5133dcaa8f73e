-- Days from period to filing, by sector and form.
WITH lags AS (
    SELECT coalesce(sector, 'unknown') AS sector, filing_type,
           if(period_end <= filed_on, filed_on - period_end, NULL) AS days
    FROM dated_filings LEFT JOIN stored_stocks USING (ticker)
)
SELECT sector, filing_type, count(*) AS filings, count(days) AS dated, avg(days) AS mean_lag,
       median(days) AS median_lag, max(days)::INT AS max_lag
FROM lags
GROUP BY sector, filing_type
