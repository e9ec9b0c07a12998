WITH states AS (
    SELECT app_id, observed_at, update_id, CASE WHEN NOT delisted THEN Price END AS state
    FROM {{updates}} WHERE delisted OR Price >= 0
), compared AS (
    SELECT *,
           state IS DISTINCT FROM lag(state) OVER feed AS changed,
           lead(observed_at) OVER feed AS next_at
    FROM states
    WINDOW feed AS (PARTITION BY app_id ORDER BY observed_at, update_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (changed) OVER (PARTITION BY app_id ORDER BY observed_at, update_id)
               AS period_no
    FROM compared WHERE state IS NOT NULL
)
SELECT app_id, period_no,
       min(state) AS Price,
       min(observed_at) AS valid_from,
       last(next_at ORDER BY observed_at, update_id) AS valid_to,
       count(*) AS readings
FROM numbered
GROUP BY app_id, period_no
