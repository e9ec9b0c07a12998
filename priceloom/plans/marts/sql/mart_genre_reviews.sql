SELECT Genre,
       count(*) AS games_count,
       round_even(avg(ReviewRatio) * 1000, 0) / 1000 AS avg_review_ratio,
       round_even(median(ReviewRatio) * 1000, 0) / 1000 AS median_review_ratio,
       round_even(avg(Price) * 100, 0) / 100 AS avg_price,
       round_even(median(Price) * 100, 0) / 100 AS median_price,
       round_even(avg(TotalReviews::DOUBLE) * 10, 0) / 10 AS avg_total_reviews
FROM {{genre_occurrences}}
WHERE Price IS NOT NULL AND well_reviewed
GROUP BY Genre
