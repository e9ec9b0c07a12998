SELECT observed_at::DATE AS observed_day,
       PriceBand,
       count(*) AS readings,
       count(DISTINCT app_id) AS listings,
       avg(Price) AS avg_price,
       min(Price) AS min_price,
       max(Price) AS max_price
FROM {{updates}}
WHERE NOT delisted AND Price >= 0 AND received_at <= observed_at + INTERVAL 72 HOUR
GROUP BY ALL
