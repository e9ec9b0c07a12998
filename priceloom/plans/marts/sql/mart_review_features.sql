SELECT Name,
       round_even(Price * 100, 0) / 100 AS Price,
       round_even(ReviewRatio * 10000, 0) / 10000 AS ReviewRatio,
       TotalReviews,
       Genres
FROM {{games}}
WHERE Price IS NOT NULL AND well_reviewed
