WITH ranked AS (
    SELECT Genre, Price, ReviewRatio,
           rank() OVER (PARTITION BY Genre ORDER BY Price)
               + (count(*) OVER (PARTITION BY Genre, Price) - 1) / 2 AS price_rank,
           rank() OVER (PARTITION BY Genre ORDER BY ReviewRatio)
               + (count(*) OVER (PARTITION BY Genre, ReviewRatio) - 1) / 2 AS ratio_rank
    FROM {{game_genres}} WHERE Price >= 0 AND well_reviewed
)
SELECT Genre,
       count(*) AS games_count,
       CASE WHEN least(count(DISTINCT Price), count(DISTINCT ReviewRatio)) > 1
            THEN corr(Price, ReviewRatio) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(price_rank, ratio_rank) END AS spearman
FROM ranked
GROUP BY Genre
HAVING count(*) >= 50
