SELECT Name, Genre, Price,
       count(*) OVER (PARTITION BY Genre) AS genre_games,
       rank() OVER (PARTITION BY Genre ORDER BY Price) - 1 AS cheaper_games,
       100 * (cheaper_games + count(*) OVER (PARTITION BY Genre, Price) / 2) / genre_games
           AS percentile,
       Price / median(Price) OVER (PARTITION BY Genre) AS price_to_median
FROM {{game_genres}}
WHERE Price > 0
