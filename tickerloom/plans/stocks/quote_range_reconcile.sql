-- Each stock's reported 52-week range against its history.
WITH gaps AS (
    SELECT ticker,
           list_max([b.high FOR b IN price_history IF isfinite(b.high)]) AS history_high,
           list_min([b.low FOR b IN price_history IF isfinite(b.low)]) AS history_low,
           if(isfinite(fifty_two_week_high) AND fifty_two_week_high > 0 AND history_high > 0,
              fifty_two_week_high / history_high - 1, NULL) AS high_gap,
           if(isfinite(fifty_two_week_low) AND fifty_two_week_low > 0 AND history_low > 0,
              fifty_two_week_low / history_low - 1, NULL) AS low_gap
    FROM stored_stocks
)
SELECT *, CASE WHEN abs(high_gap) > 0.02::DOUBLE OR abs(low_gap) > 0.02::DOUBLE THEN 'mismatch'
               WHEN high_gap IS NULL OR low_gap IS NULL THEN 'unknown' ELSE 'ok' END AS status
FROM gaps
