WITH states AS MATERIALIZED (
    SELECT app_id, observed_at, update_id, CASE WHEN NOT delisted THEN Price END AS state
    FROM {{updates}} WHERE delisted OR Price >= 0
), calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(observed_at)), max(observed_at), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM states
), closing AS (
    SELECT month_start, state
    FROM calendar JOIN states ON observed_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, app_id ORDER BY observed_at DESC, update_id DESC
    ) = 1
)
SELECT month_start,
       count(state) AS listed_games,
       count(*) FILTER (state = 0) AS free_games,
       avg(state) FILTER (state > 0) AS avg_price_paid,
       median(state) FILTER (state > 0) AS median_price_paid
FROM closing
GROUP BY month_start
