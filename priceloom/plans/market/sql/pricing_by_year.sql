WITH years AS (
    SELECT ReleaseYear,
           count(*) AS games_count,
           count(*) FILTER (Price > 0) AS paid_games,
           count(*) FILTER (Price = 0) / count(*) * 100 AS free_pct,
           avg(Price) FILTER (Price > 0) AS avg_price_paid,
           median(Price) FILTER (Price > 0) AS median_price_paid
    FROM {{games}}
    WHERE Price >= 0 AND ReleaseYear IS NOT NULL
    GROUP BY ReleaseYear
)
SELECT years.*, years.avg_price_paid / earlier.avg_price_paid AS ratio_to_prior_year
FROM years LEFT JOIN years AS earlier ON earlier.ReleaseYear = years.ReleaseYear - 1
