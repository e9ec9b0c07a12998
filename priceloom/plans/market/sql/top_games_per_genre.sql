SELECT Genre, PriceBand,
       (row_number() OVER (
           PARTITION BY Genre, PriceBand ORDER BY ReviewRatio DESC, TotalReviews DESC, Name
       ))::INTEGER AS place,
       Name, Price, ReviewRatio, TotalReviews
FROM {{game_genres}}
WHERE Price >= 0 AND well_reviewed
QUALIFY place <= 10
