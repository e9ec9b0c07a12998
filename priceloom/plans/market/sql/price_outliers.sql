SELECT Name, Genre, Price,
       quantile_cont(Price, 0.25) OVER in_genre AS lower_quartile,
       quantile_cont(Price, 0.75) OVER in_genre AS upper_quartile,
       upper_quartile + 3 * (upper_quartile - lower_quartile) AS fence
FROM {{game_genres}}
WHERE Price > 0
WINDOW in_genre AS (PARTITION BY Genre)
QUALIFY count(*) OVER in_genre >= 50 AND Price - fence > 1e-6
