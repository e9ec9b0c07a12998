WITH tagged AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY Genre) AS genre_games FROM {{game_genres}}
)
SELECT a.Genre AS genre_a,
       b.Genre AS genre_b,
       count(*) AS games_count,
       count(*) * (SELECT count(DISTINCT Name) FROM tagged) / (a.genre_games * b.genre_games)
           AS lift,
       avg(a.Price) FILTER (a.Price > 0) AS avg_price_paid,
       avg(a.ReviewRatio) FILTER (a.well_reviewed) AS avg_review_ratio
FROM tagged AS a JOIN tagged AS b ON a.Name = b.Name AND a.Genre < b.Genre
GROUP BY a.Genre, b.Genre, a.genre_games, b.genre_games
