WITH compared AS (
    SELECT *,
           coalesce(lag(Price) OVER feed >= regular_price, true) AS opens,
           lead(observed_at) OVER feed AS next_at
    FROM {{paid_readings}}
    WINDOW feed AS (PARTITION BY app_id ORDER BY observed_at, update_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY app_id ORDER BY observed_at, update_id)
               AS episode_no
    FROM compared WHERE Price < regular_price
)
SELECT app_id, episode_no,
       min(observed_at) AS started_at,
       last(next_at ORDER BY observed_at, update_id) AS ended_at,
       regular_price,
       min(Price) AS lowest_price,
       count(*) AS readings
FROM numbered
GROUP BY app_id, episode_no, regular_price
