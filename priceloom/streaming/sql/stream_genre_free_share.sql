WITH latest AS (
    SELECT * FROM {{updates}}
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY observed_at DESC, update_id DESC) = 1
)
SELECT Genre,
       count(*) AS games_count,
       count(*) FILTER (Price = 0) AS free_games,
       count(*) FILTER (Price >= 30) AS premium_games,
       free_games / games_count * 100 AS free_pct,
       avg(Price) FILTER (Price > 0) AS avg_price_paid
FROM (SELECT unnest(known_tokens) AS Genre, Price FROM latest WHERE NOT delisted AND Price >= 0)
GROUP BY Genre
