WITH main_genres AS (
    SELECT Publisher, Genre AS main_genre
    FROM {{game_genres}}
    GROUP BY Publisher, Genre
    QUALIFY row_number() OVER (PARTITION BY Publisher ORDER BY count(*) DESC, Genre) = 1
)
SELECT Publisher,
       count(*) AS games_count,
       count(*) FILTER (Price > 0) AS paid_games,
       median(Price) FILTER (Price > 0) AS median_price_paid,
       coalesce(sum(TotalReviews) FILTER (least(PositiveReviews, NegativeReviews) >= 0), 0)::BIGINT
           AS total_reviews,
       sum(PositiveReviews) FILTER (least(PositiveReviews, NegativeReviews) >= 0)
           / nullif(total_reviews, 0) AS pooled_ratio,
       min(ReleaseYear) AS first_year,
       max(ReleaseYear) AS last_year,
       main_genre,
       first(Name ORDER BY TotalReviews DESC, Name) AS top_game
FROM {{games}} LEFT JOIN main_genres USING (Publisher)
WHERE Publisher != 'Unknown'
GROUP BY Publisher, main_genre
