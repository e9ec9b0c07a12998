WITH ranges AS (
    SELECT PriceBand,
           coalesce(owners_low || ' - ' || owners_high, 'Unknown') AS owner_range,
           owners_low,
           owners_high,
           count(*) AS games_count
    FROM {{games}} WHERE Price >= 0
    GROUP BY ALL
)
SELECT *,
       games_count / sum(games_count) OVER (PARTITION BY PriceBand) * 100 AS share_pct,
       CASE WHEN owners_low IS NOT NULL
            THEN sum(games_count) OVER (ranged ORDER BY owners_low, owners_high)
                 / sum(games_count) OVER ranged * 100 END AS cumulative_pct
FROM ranges
WINDOW ranged AS (PARTITION BY PriceBand, owners_low IS NULL)
