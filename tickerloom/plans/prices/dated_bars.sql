-- Every landed bar with its exchange-local date, null if that is no real date.
SELECT *, if(regexp_matches(bar_time, '^\d{4}-\d\d-\d\d') AND bar_time[:4] != '0000',
             TRY_CAST(bar_time[:10] AS DATE), NULL) AS trade_date
FROM price_bars
