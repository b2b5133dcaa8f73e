-- The maximal runs of equal analyst views per ticker.
WITH flagged AS (
    SELECT *, (recommendation, target_mean_price, analyst_count) AS opinion,
           opinion IS DISTINCT FROM lag(opinion) OVER arrival AS is_new
    FROM quote_fundamentals
    WINDOW arrival AS (PARTITION BY ticker ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS run
    FROM flagged
)
SELECT ticker, run::INT AS version, recommendation, target_mean_price, analyst_count,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY run) AS valid_to,
       count(*) AS snapshots
FROM numbered
GROUP BY ticker, run, recommendation, target_mean_price, analyst_count
