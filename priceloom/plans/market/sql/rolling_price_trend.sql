WITH releases AS MATERIALIZED (
    SELECT make_date(ReleaseYear, ReleaseMonth, 1) AS released, Price
    FROM {{games}} WHERE Price > 0 AND ReleaseYear IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(released), max(released), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM releases
)
SELECT month_start,
       count(*) FILTER (released = month_start) AS releases_count,
       count(Price) AS window_count,
       avg(Price) AS window_avg_price,
       median(Price) AS window_median_price
FROM calendar LEFT JOIN releases ON released BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY month_start
