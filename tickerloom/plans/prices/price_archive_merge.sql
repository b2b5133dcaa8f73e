-- The stored histories with the landed bars merged in.
WITH unnested AS (
    SELECT ticker, unnest(price_history) AS bar, generate_subscripts(price_history, 1) AS position
    FROM stored_stocks
), archived AS (
    SELECT ticker, TRY_CAST(bar.date AS DATE) AS trade_date,
           bar.open, bar.high, bar.low, bar.close, bar.volume
    FROM unnested
    WHERE regexp_full_match(bar.date, '\d{4}-\d\d-\d\d') AND trade_date >= DATE '0001-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY position DESC) = 1
)
SELECT *, 'kept' AS action FROM archived ANTI JOIN daily_bars_load USING (ticker, trade_date)
UNION ALL
SELECT d.* EXCLUDE (fetch_id), if(a.ticker IS NULL, 'inserted', 'replaced')
FROM daily_bars_load d LEFT JOIN archived a USING (ticker, trade_date)
