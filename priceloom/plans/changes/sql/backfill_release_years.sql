WITH stored AS (
    SELECT 'games_raw' AS source_table, clean.* FROM {{games}}
    WHERE ReleaseYear IS NULL OR ReleaseYear NOT BETWEEN 2023 AND 2025
    UNION ALL
    SELECT 'games_next', clean.*
    FROM {{games_of games_next}}
    WHERE ReleaseYear BETWEEN 2023 AND 2025
)
SELECT coalesce(ReleaseYear::VARCHAR, 'Unknown') AS release_year,
       source_table,
       count(*) AS games_count,
       sum(TotalReviews)::BIGINT AS total_reviews,
       avg(Price) FILTER (Price > 0) AS avg_price_paid
FROM stored
GROUP BY ALL
