WITH was AS (
    SELECT Genre, count(*) AS n FROM {{genre_occurrences}} WHERE Price >= 0 GROUP BY Genre
), now AS (
    SELECT unnest(known_tokens) AS Genre, Price FROM {{games_of games_next}} WHERE Price >= 0
)
SELECT Genre,
       coalesce(max(n), 0) AS games_before,
       count(*) AS games_count,
       count(*) FILTER (Price = 0) AS free_games,
       count(*) FILTER (Price >= 30) AS premium_games,
       avg(Price) FILTER (Price > 0) AS avg_price_paid
FROM now LEFT JOIN was USING (Genre)
GROUP BY Genre
