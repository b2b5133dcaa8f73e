-- The returns of the first three trading days from each filing on.
WITH days AS (
    SELECT accession_number, f.ticker, filing_type, filed_on, daily_return, market_return
    FROM dated_filings f
    LEFT JOIN daily_returns r
        ON f.ticker = r.ticker AND trade_date BETWEEN filed_on AND filed_on + 10
    WHERE filed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY trade_date) <= 3
)
SELECT accession_number, ticker, filing_type, filed_on, count(daily_return)::INT AS event_days,
       sum(daily_return) AS stock_return, sum(daily_return - market_return) AS abnormal_return
FROM days
GROUP BY accession_number, ticker, filing_type, filed_on
