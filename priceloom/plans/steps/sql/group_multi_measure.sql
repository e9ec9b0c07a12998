SELECT ReleaseYear,
       count(*) AS games_count,
       round_even(avg(ReviewRatio) * 1000, 0) / 1000 AS avg_review_ratio,
       round_even(median(ReviewRatio) * 1000, 0) / 1000 AS median_review_ratio,
       round_even(min(ReviewRatio) * 1000, 0) / 1000 AS min_review_ratio,
       round_even(max(ReviewRatio) * 1000, 0) / 1000 AS max_review_ratio,
       unnest({{price_summary}})
FROM {{games}}
WHERE Price IS NOT NULL AND well_reviewed AND ReleaseYear IS NOT NULL
GROUP BY ReleaseYear
