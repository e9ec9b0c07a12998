WITH launches AS MATERIALIZED (
    SELECT Name, Genre, release_day, Price FROM {{game_genres}}
    WHERE Price > 0 AND release_day IS NOT NULL
)
SELECT game.*,
       count(*) - 1 AS rivals,
       avg(other.Price) FILTER (other.Name != game.Name) AS rival_avg_price,
       count(*) FILTER (other.Price < game.Price) AS cheaper_rivals
FROM launches AS game, range(-14, 15) AS gaps (gap), launches AS other
WHERE other.Genre = game.Genre AND other.release_day = game.release_day + gap::INTEGER
GROUP BY ALL
