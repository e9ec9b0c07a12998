-- The readings with a price above 0, beside their listing's regular price.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY app_id, Price) AS times
    FROM {{updates}} WHERE NOT delisted AND Price > 0
)
SELECT *,
       first_value(Price) OVER (PARTITION BY app_id ORDER BY times DESC, Price DESC)
           AS regular_price
FROM counted
