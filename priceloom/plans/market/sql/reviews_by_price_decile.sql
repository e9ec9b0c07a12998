WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY Price) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM {{games}} WHERE Price > 0 AND well_reviewed
)
SELECT decile,
       count(*) AS games_count,
       min(Price) AS min_price,
       max(Price) AS max_price,
       avg(ReviewRatio) AS avg_review_ratio,
       median(ReviewRatio) AS median_review_ratio,
       avg(TotalReviews) AS avg_total_reviews
FROM placed
GROUP BY decile
